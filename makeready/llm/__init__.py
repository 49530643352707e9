"""Operators that prepare text for training language models.

Each module provides one operator as a DataFrame transformation, plus a ``(spark, data_dir)`` job
that applies it to a whole table. Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle by value, so executors need this package's dependencies but not the package itself.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
