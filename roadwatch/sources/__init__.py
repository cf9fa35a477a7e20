"""Readers and writers for Parquet tables, the text feed, CSV results and scratch storage."""
