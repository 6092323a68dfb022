"""Readers for Parquet tables and raw JSON export files."""
