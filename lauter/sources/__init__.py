"""Readers and writers: web pages, raw JSON, Parquet, versioned tables and the catalog."""
