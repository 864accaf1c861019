"""Paytide: ingestion, reporting and risk analytics for a mobile-money marketplace, on PySpark."""

__version__ = "0.2.0"
