"""Operators that turn a raw corpus into training data for language models.

Nothing else in the library imports this package. Its executor-side code is pickled by value, so executors
need NumPy, PyArrow, ``regex`` and ``xxhash`` installed, but not the package itself.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
