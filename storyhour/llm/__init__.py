"""Operators that turn crawled pages and documents into training data for language models.

Nothing else in the library depends on this package. ``queries`` applies each operator to a
directory of tables.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors need only the third-party libraries. Broadcast
# variables are not pickled this way, so they must hold built-in, NumPy or Arrow values.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
