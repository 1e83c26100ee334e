"""Telemetry analytics on PySpark: ingest, search, chart, correlate and time-shift traces, logs and metrics."""

__version__ = "0.1.0"
