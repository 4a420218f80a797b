"""Readers: Parquet tables by folder, CSV files, and CSV text held as lines."""
