"""Prepare text corpora for language model training.

Operators take a DataFrame of documents with an integer `doc_id` and a `text` column. They read only
their documented columns, so other columns can have any name. Null text is treated as empty.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not have to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
