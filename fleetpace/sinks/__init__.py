"""Output sinks: CSV exports for end users and Parquet tables for downstream jobs."""
