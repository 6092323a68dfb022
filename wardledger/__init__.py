"""Normalize flat hospital billing exports into a validated warehouse and analyze it with Spark."""
