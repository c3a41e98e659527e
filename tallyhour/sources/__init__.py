"""Data sources and sinks: the landing bucket, Parquet tables, the stage and the logs."""
