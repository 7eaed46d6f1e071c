"""A bike-share data platform on PySpark: ingestion, warehouse, monitoring and rebalancing."""

__version__ = "0.1.0"
