"""Models trained on billing lines."""
