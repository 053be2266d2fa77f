"""DataFrame operators: bars, catalog and chain, roll folds, the splice, time series and reports."""
