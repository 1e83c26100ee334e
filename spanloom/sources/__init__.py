"""Readers and parsers for raw telemetry, and readers and writers for the stored tables."""
