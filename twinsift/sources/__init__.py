"""Readers and writers for Parquet tables, CSV files, and tables containing the raw text of uploaded CSV files."""
