"""Constraint checks, data profiling and schema design validation."""
