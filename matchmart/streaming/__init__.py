"""Continuous ingestion of arriving match documents."""
