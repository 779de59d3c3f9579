"""Partitioning strategies that prevent skewed keys or timestamps from overloading a single task."""
