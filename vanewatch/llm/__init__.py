"""Operators that prepare a text corpus for training language models.

Each module implements one operator and documents how it handles nulls, duplicates and other edge cases.
``queries`` applies them to a folder of corpus tables. Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
