"""Operators that prepare a text corpus for training language models.

Nothing else in the library imports this package. ``queries`` applies each operator to the corpus tables.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value, so executors need the third-party libraries installed but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
