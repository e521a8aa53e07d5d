"""Data I/O: input schemas, Parquet exports, catalog tables and shared scratch storage."""
