"""Sinks that publish results as tables, delimited text and per-category documents."""
