"""Preparing text corpora for training language models."""

import sys

from pyspark import cloudpickle

# Functions of this subpackage run inside Python workers; shipped by value, they don't need it installed there.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
