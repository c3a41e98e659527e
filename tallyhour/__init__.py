"""Hourly activity rollups on Spark: from gzipped JSON events to a warehouse table."""

__version__ = "0.1.0"
