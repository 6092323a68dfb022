"""Audit jobs that reconcile lines and amounts between the export and the warehouse."""
