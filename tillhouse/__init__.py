"""Tillhouse: an online shop's analytics warehouse, built as PySpark jobs."""

__version__ = "0.1.0"
