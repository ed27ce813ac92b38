"""Happiness-score ETL, model training, stream scoring and prediction analytics on PySpark."""

__version__ = "0.1.0"
