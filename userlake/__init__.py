"""Spark jobs that generate, ingest, clean, catalogue and analyse user records."""

__version__ = "0.1.0"
