"""Latency and throughput analytics for event streams, on Spark."""

__version__ = "0.1.0"
