"""Retail order cleaning, storage and sales analytics on Apache Spark."""

__version__ = "0.2.0"
