"""Jobs that handle late readings, and reports for choosing a late-data policy."""
