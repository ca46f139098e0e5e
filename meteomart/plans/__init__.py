"""Whole jobs: ingest, processing, analysis, training and their incremental forms."""
