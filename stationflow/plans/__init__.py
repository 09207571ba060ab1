"""Jobs that compose operators and write the warehouse tables."""
