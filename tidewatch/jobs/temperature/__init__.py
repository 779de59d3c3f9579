"""Temperature averages, extremes and trends."""
