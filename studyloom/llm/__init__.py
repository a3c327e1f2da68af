"""Jobs that turn a text corpus into training data: filtering, deduplication, scoring, mixing, packing, sharding."""

import sys

from pyspark import cloudpickle

# Pickle task functions by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
