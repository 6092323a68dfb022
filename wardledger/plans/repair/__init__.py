"""Data corrections that an insert-only load cannot apply."""
