"""Operators that turn a crawled corpus into training data for language models.

Nothing else in the library depends on this package. Its README describes the operators and how they fit together.
"""

import sys

from pyspark import cloudpickle

# Pickle these modules by value so executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
