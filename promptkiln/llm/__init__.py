"""Operators for preparing language-model training text, and the queries that apply them.

Every operator takes and returns DataFrames.  Row-wise text work runs in Arrow
batches inside tasks; Spark partitions, shuffles and joins everything else.
"""

import sys

from pyspark import cloudpickle

# Ship this package's helpers to the Python workers by value, so tasks run even
# where the package is not on the workers' import path.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
