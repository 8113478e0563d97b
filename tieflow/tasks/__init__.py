"""NumPy helpers that run inside Spark tasks, on components whose size Spark has already checked.

The package is pickled by value, so executors need NumPy and PyArrow but do not need this library installed.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
