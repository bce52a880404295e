-- A lossless gzip CSV round trip returns the scoring images unchanged.
SELECT * FROM digits_score
