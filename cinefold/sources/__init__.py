"""Raw file readers and table sinks.

Task code is pickled by value and shipped with each job, so executors do not need the library installed.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
