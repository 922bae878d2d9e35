"""Operators that turn a raw text corpus into training data for language models.

They read documents from the columns ``doc_id`` and ``text``. Nothing else in the library imports
this package.
"""

import sys

from pyspark import cloudpickle

# Pickle the batch kernels by value so executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
