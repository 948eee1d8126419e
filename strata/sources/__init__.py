"""Readers and writers: CSV drop files, Parquet layers and input tables."""
