"""Hospital billing batch jobs, grouped by purpose."""
