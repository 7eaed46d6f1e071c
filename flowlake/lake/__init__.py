"""Storage layer: Parquet tables, message folders and scratch space."""
