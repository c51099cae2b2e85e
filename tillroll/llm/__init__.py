"""Operators that prepare text for training language models. Nothing else in the library depends on them.

All operators treat null text as an empty string and read text without truncation. Empty input produces an
empty result. Operators that add columns overwrite existing columns of the same name and preserve the rest.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so its code ships with each task and executors need only its dependencies.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
