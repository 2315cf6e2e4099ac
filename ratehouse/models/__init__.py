"""Staging view, downstream marts, data quality checks and dashboard tables."""
