"""Text corpus preprocessing for language model training.

The operators take DataFrames of documents with `doc_id` and `text` columns, and always process the full text.
Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors only need the third-party libraries installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
