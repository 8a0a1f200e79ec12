"""Readers and writers for Parquet, CSV, JSON, uploaded files and atomically updated tables."""
