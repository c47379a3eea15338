"""Operators that prepare a text corpus for training language models.

They take a DataFrame of documents with an integer `doc_id` and a `text` column. Nothing else in
the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
