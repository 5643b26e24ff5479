"""Used-car price modelling on Spark: cleaning, encoding, training, valuation and explanation."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Serialize the NumPy routines with the tasks that call them, so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
