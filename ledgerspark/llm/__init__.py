"""Operators for preparing language-model training data.

Functions of this package reach the executors by value, so they need no installed copy of it.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
