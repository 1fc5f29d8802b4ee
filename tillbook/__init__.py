"""Retail sales on Spark: from CSV exports to validated, reconciled revenue tables."""

__version__ = "0.1.0"
