-- Seeded 70/30 split by PassengerId: z = ((id mod p) * 48271 + 12345) mod p, h = z^2 mod p, train when h mod 100 < 70.
WITH z AS (
  SELECT PassengerId,
         ((((PassengerId % 2147483647) + 2147483647) % 2147483647) * 48271 + 12345) % 2147483647 AS z
  FROM passengers_train
)
SELECT PassengerId, ((z * z) % 2147483647) % 100 < 70 AS in_train
FROM z
