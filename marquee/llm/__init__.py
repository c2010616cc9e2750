"""Operators that prepare text corpora for training language models.

Each module holds one operator on DataFrames and the job that applies it to a
folder of tables.  Nothing outside this package depends on it.
"""

import sys

from pyspark import cloudpickle

# Functions that run in tasks travel with them, so executors need not have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
