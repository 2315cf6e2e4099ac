"""Scheduled jobs that orchestrate the ingestion and modelling steps."""
