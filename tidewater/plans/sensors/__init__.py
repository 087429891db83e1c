"""Sensor topic ingestion: accepted readings and refused messages."""
