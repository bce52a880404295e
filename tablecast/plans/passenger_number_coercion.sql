-- Whole numbers, -1 where there is none: decimals truncated, tickets only if they are nothing but an integer.
SELECT PassengerId,
       CAST(CASE WHEN Age IS NULL OR isnan(Age) THEN -1 ELSE trunc(greatest(least(Age, 2147483647), -2147483648)) END AS INTEGER) AS Age_INT,
       CAST(CASE WHEN Fare IS NULL OR isnan(Fare) THEN -1 ELSE trunc(greatest(least(Fare, 2147483647), -2147483648)) END AS INTEGER) AS Fare_INT,
       coalesce(CASE WHEN regexp_full_match(Ticket, '[+-]?[0-9]+') THEN TRY_CAST(Ticket AS INTEGER) END, -1) AS Ticket_INT
FROM passengers_score
