"""Operators that prepare text corpora for training language models."""

import sys

from pyspark import cloudpickle

# Python functions travel to the executors by value, so these need no copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
