"""Entity resolution for patient and staff records."""
