"""Schema-generic DataFrame operators: profiling, statistics, imputation,
duplicates, outliers, encoding, binning, relational helpers and models."""
