"""Operators that prepare text for training language models.

The rest of the library doesn't depend on this package. See `README.md` in this directory.
"""

import sys

from pyspark import cloudpickle

# Pickle executor-side functions by value, so executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
