"""Prepare language model training data from web pages and documents.

See README.md in this package for the operators. Nothing else in the library depends on them.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value, so executors need NumPy, Arrow and zstandard but not tillbook.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
