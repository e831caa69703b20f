"""Batch and streaming Spark jobs that ingest, clean, store and analyse social-media posts."""

__version__ = "0.2.0"
