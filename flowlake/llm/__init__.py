"""Operators that prepare text corpora for training language models. See this package's README.md."""

import sys

from pyspark import cloudpickle

# Pickle this package's functions by value so that executors don't need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
