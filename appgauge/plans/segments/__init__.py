"""Metrics, load jobs and maintenance for the daily segment table."""
