"""Jobs that validate campaign files and load them into the warehouse tables."""
