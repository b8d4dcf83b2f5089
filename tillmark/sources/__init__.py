"""Schema definitions, readers and writers for Parquet and CSV tables."""
