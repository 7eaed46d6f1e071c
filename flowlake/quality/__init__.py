"""Data quality checks with severity levels, persisted results, and alerts."""
