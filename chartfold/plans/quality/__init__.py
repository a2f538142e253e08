"""Data quality: exact and approximate profiling, data loss checks and document validation."""
