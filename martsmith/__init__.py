"""A Spark marketplace data mart that builds a star schema and reports from raw department feeds."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle the few functions that run in tasks by value, so executors don't need martsmith installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
