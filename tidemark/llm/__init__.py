"""Operators that prepare text corpora for training language models.

Each module holds one operator with its general interface, and a function of
``(spark, base_dir)`` that applies it to whole tables. Nothing outside this package
imports it.
"""

import sys

from pyspark import cloudpickle

# Functions of this package travel to Python workers by value, so executors need only
# the public libraries, not an installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
