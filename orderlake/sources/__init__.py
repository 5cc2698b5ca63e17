"""Readers and writers for landing CSV files, Parquet tables and scratch storage."""
