-- A lossless CSV round trip returns the table unchanged.
SELECT * FROM passengers_train
