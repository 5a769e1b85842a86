"""Operators that turn a raw text corpus into training data for language models.

Documents are rows with an integer ``doc_id`` and a ``text``. Both are nullable and duplicate rows are allowed.
Operators that add columns preserve the input columns, overwriting any that share a name with an output column.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors need NumPy and PyArrow but not the package itself.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
