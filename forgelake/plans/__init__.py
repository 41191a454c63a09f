"""Batch jobs that materialize the data model: star schema builds, table maintenance and the daily pipeline."""
