"""Financial and clinical reports over the warehouse."""
