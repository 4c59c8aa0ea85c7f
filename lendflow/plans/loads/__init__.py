"""Ingest source tables and refresh derived tables."""
