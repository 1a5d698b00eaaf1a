"""Operators that prepare text corpora for language-model training.

Each module holds one operator; ``jobs`` holds the runnable jobs over a folder
of tables.  Nothing else in the library imports this subpackage.
"""

import sys

from pyspark import cloudpickle

# Functions for Python workers are sent by value, so executors need no installed package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
