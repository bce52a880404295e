-- Years from construction to remodelling of each training sale.
SELECT Id, YearRemodAdd - YearBuilt AS RemodAdd
FROM houses_train
