"""Readers for Parquet tables, CSV extracts, delivered files and JSON Lines."""
