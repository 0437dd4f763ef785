"""Batch jobs: the daily reports, data-quality checks and analytics over the feeds."""
