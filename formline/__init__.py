"""Match features, ratings and win models for Australian football, built on PySpark."""

import sys

from pyspark import cloudpickle

# Pickle by value to ship the NumPy helpers with the job, so executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
