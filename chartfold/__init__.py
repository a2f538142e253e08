"""Consolidate messy patient administration extracts into one FHIR-style document per person."""

__version__ = "0.1.0"
