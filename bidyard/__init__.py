"""Auction processing and retail site selection on Apache Spark."""

__version__ = "0.1.0"
