"""Customer and marketing analytics on Spark: experiments, attribution, churn, segments and profiling."""

__version__ = "0.1.0"
