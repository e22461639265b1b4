"""Collect, label and analyse reader comments on news articles with Spark."""

import sys

from pyspark import cloudpickle

__version__ = "0.2.0"

# Pickle the few functions that run in tasks by value, so executors don't need moodwire installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
