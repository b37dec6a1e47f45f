"""Market-return analytics on Spark: compute returns and statistics from ticks as time-series points."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle the few NumPy kernels by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
