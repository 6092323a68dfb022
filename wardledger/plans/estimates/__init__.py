"""Sketch-based estimates for sizing and monitoring loads."""
