"""Operators that prepare a text corpus for training a language model.

Text operators take a DataFrame with `doc_id` and `text` columns and ignore all other columns,
regardless of name. The rest of the library doesn't depend on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it doesn't need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
