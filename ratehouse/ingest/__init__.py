"""Ingest API responses, uploaded files and insert batches into the rates table."""
