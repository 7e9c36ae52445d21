"""Readers and writers for landing zone JSON, Parquet tables, the catalog and the weather API."""
