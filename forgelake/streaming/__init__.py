"""Streaming jobs. Each processes all available data, stops, and resumes from its checkpoint on the next run.

No job uses a watermark, because events can arrive weeks late and none may be dropped. State is kept in Parquet
tables, so it grows on shared storage rather than in executor memory.
"""
