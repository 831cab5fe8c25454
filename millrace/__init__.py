"""Millrace: Spark jobs for text dumps, threads, feeds, wide survey data, rasters and graphs."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle by value so that the few functions that run on executors are serialized with their tasks
# and this package does not need to be installed there.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
