"""Entity resolution and link analysis jobs."""
