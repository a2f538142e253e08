"""Ingestion of post-snapshot data: delivered CSV files and the change message feed."""
