"""Price-bar storage, technical indicators and rule-based backtests on Apache Spark."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle the NumPy helpers by value, so executors need NumPy and Arrow installed but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
