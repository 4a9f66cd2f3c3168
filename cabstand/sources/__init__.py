"""Readers and writers for raw files, staged files, zone layers, Parquet tables and databases."""
