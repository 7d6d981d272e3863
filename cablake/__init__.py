"""Cab trip analytics on Spark: monthly ingestion, data quality checks, reports and fare models."""

__version__ = "0.1.0"
