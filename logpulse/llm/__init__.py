"""Operators that prepare text collections for training language models.

Each module holds one operator that takes and returns DataFrames;
``queries`` applies them to stored tables.  Nothing else in the library
depends on this package.
"""

import sys

from pyspark import cloudpickle

# Functions that run in tasks travel with the job, so executors need no copy of the library.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
