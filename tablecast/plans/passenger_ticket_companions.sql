-- People on each scoring passenger's ticket, the labelled ones, and the survivors among those.
WITH people AS (
    SELECT Ticket, PassengerId, 1 AS labelled, CAST(Survived = 1 AS INTEGER) AS survived FROM passengers_train
    UNION ALL
    SELECT Ticket, PassengerId, 0, 0 FROM passengers_score
),
parties AS (
    SELECT Ticket,
           count(DISTINCT PassengerId) AS party_size,
           count(DISTINCT PassengerId) FILTER (labelled = 1) AS labelled,
           count(DISTINCT PassengerId) FILTER (survived = 1) AS survived
    FROM people GROUP BY Ticket
)
SELECT s.PassengerId, s.Ticket, party_size, labelled, survived, survived / nullif(labelled, 0) AS survival_rate
FROM passengers_score s JOIN parties p ON s.Ticket = p.Ticket
