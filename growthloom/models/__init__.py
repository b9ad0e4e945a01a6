"""Distributed model fitting. Rows are aggregated on executors; only sums and parameters are transferred."""
