"""DataFrame transformations: cleaning, profiling, reporting and feature engineering."""
