"""DataFrame operators for feature engineering, ranking, binning, sampling, metrics and profiling."""
