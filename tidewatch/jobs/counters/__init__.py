"""Running totals of keyed counters."""
