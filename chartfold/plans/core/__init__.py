"""Core pipeline that consolidates four extracts into one Patient document per person."""
