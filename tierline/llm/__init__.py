"""Operators that prepare a text corpus for training language models.

Operators take a DataFrame of documents with `doc_id` and `text` columns. Unless documented otherwise, null text is
treated as empty, null is a valid ID, duplicate rows produce duplicate results, and empty input produces empty
output. Extra columns are ignored or passed through; any that share a name with an output column are overwritten.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
