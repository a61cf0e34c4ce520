"""Readers and writers for input tables, CSV files, medallion layers and saved artifacts."""
