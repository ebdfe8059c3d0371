"""Operators that convert raw text into training data for language models.

Each takes a DataFrame with a long ``doc_id`` and a string ``text`` column. Operators that annotate
documents ignore all other columns and return one row per input row. Operators that filter or
rewrite documents preserve all input columns, regardless of name. Empty input produces empty
output. Each operator documents how it handles nulls and duplicate rows.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so it does not have to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
