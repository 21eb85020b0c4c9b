"""Spark jobs for statistical learning on large tables."""

import sys

from pyspark import cloudpickle

# Pickle task functions by value so that the package does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
