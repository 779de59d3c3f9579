"""Keyed event analytics for sensor and payment feeds, on Spark tables and streams."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle the small amount of Python code that runs in tasks by value, so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
