"""Readers and writers for Parquet, CSV, JDBC and versioned table folders."""
