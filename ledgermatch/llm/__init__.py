"""Operators for preparing text corpora: cleaning, deduplication, sharding, tokenizing and scoring."""

import sys

from pyspark import cloudpickle

# Tasks carry the code of these modules, so executors need no copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
