"""Preparing text for language-model training: cleaning, deduplication, scoring, mixing, encoding."""

import sys

from pyspark import cloudpickle

# Ship this package's task functions by value, so executors need not have it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
