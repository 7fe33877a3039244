"""Operators that prepare a text corpus for language-model training.

Each module holds one operator over DataFrames plus the job that applies it
to a whole table.  Nothing outside this package imports it.
"""

from pyspark import cloudpickle

import quarry

# Functions that run in Python on executors carry this package's code with
# them, so executors need not have it installed.
cloudpickle.register_pickle_by_value(quarry)
