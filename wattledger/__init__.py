"""Interval-meter data quality and energy-wheeling settlement on Apache Spark."""

__version__ = "0.1.0"
