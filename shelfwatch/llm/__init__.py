"""Operators that prepare text corpora for training language models. The rest of the library doesn't use them."""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
