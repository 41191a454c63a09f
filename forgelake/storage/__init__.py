"""Parquet tables in Spark's catalog, with writes that keep them consistent when a job fails."""
