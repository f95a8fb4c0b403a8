"""Operators that turn a raw corpus into training data: filtering, deduplication, mixing, packing and search."""

import sys

from pyspark import cloudpickle

# Pickle the NumPy code by value so that it ships with each task and executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
