"""Data quality reports on missing, stale, duplicate and implausible rates."""
