"""Machine learning jobs trained on the warehouse tables."""
