"""Retail analytics on Apache Spark: marts, reports, models and streams over a sales star schema."""

__version__ = "0.1.0"
