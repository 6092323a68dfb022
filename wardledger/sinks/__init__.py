"""Writers that publish their output atomically."""
