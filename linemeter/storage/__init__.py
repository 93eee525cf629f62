"""Output storage: database tables, Parquet tables, CSV directories and the shared workspace."""
