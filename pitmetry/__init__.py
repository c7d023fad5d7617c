"""Telemetry analytics for fleets of mining machines, on Apache Spark."""

__version__ = "0.1.0"
