"""Data sources: Parquet tables, a relational database and the raw text feed."""
