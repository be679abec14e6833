"""Preparation of text corpora for language-model training: filtering,
de-duplication, mixing, sharding, search, chat rendering and web archives."""

import sys

from pyspark import cloudpickle

# Functions of this package travel with each job, so executors need not have it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
