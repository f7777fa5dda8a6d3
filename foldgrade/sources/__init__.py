"""Readers and writers: parquet tables, images, JDBC."""
