"""Readers and writers for Parquet, CSV, raw export lines, the catalog and persisted tables."""
