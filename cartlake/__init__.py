"""Ingestion, cleaning, metrics and analytics for an e-commerce data lake, built on PySpark."""
