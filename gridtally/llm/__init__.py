"""Operators that prepare a text corpus for training language models.

Documents are DataFrames with ``doc_id`` and ``text``. Unless documented otherwise, operators add
columns to their input and preserve all rows. Duplicate rows get identical results, null text is
treated as empty, empty input yields empty output, and output columns overwrite input columns of
the same name.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so the library does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
