"""Jobs that load staged lines into the seven warehouse tables."""
