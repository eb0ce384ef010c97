"""Table definitions and utilities for reading and publishing Parquet tables."""
