"""Usage profile statistics and imputation of missing months."""
