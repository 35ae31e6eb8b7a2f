"""Cosine similarity vector index, stored as a Parquet table partitioned by cell."""
