"""Source schemas and readers, and the Parquet tables that jobs write."""
