"""Readers and writers for tables, CSV exports and saved models on any file system Spark supports."""
