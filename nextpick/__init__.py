"""Recommender system pipelines on Spark: similarity, sampling, training, scoring and evaluation."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle task code by value, so executors need only numpy and pyarrow installed, not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
