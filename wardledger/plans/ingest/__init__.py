"""Ingestion of raw export files into the typed staging table, and reports on those files."""
