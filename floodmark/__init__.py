"""Incremental loading, dimensional modelling and reporting for a savings service, on Spark."""

__version__ = "0.1.0"
