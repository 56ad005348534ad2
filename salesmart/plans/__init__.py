"""DataFrame plans of the refresh, and their statements as SQL."""
