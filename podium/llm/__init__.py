"""Operators that prepare text corpora for language-model training.

Each module holds one operator with a general interface and the query that
applies it to the stored tables.  Functions that run inside Python workers
travel by value, so executors need no import path to this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
