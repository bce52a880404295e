-- A lossless typed CSV round trip returns the scoring houses unchanged.
SELECT * FROM houses_score
