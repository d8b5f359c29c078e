"""Spark jobs that compare asset prices with house prices."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle the helpers used in Python tasks by value, so this package need not be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
