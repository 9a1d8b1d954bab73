"""Operators that prepare text corpora for training language models.

Each module holds one operator on plain DataFrames; ``jobs`` applies them to the
tables of a data folder. Nothing else in the library imports this subpackage.
"""

import sys

from pyspark import cloudpickle

# Functions that run on executors are sent there whole, so the library need only be installed on the driver.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
