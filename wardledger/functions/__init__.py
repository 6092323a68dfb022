"""Column expressions for text normalization, timestamp parsing and JSON value conversion."""
