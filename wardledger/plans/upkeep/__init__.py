"""Warehouse-wide maintenance jobs: compaction, merging and batch rollback."""
