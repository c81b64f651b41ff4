"""Wiredesk: ingestion, warehousing and reporting of news headlines on Apache Spark."""

__version__ = "0.1.0"
