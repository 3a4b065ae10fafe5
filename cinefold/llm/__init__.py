"""Operators that prepare text corpora for training language models.

Nothing else in the library imports this package. Its task code is pickled by value with each job,
so executors need NumPy, PyArrow and xxhash but do not need this library installed.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
