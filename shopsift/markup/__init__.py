"""HTML element selection, which Spark has no built-in function for.

This is the only extraction step that runs in Python, on whole Arrow batches. It returns only the matched
elements; Spark expressions in ``operators`` interpret them.
"""

from pyspark import cloudpickle

from shopsift.markup import css, picks, tree

# Pickle these modules by value so executors do not need the library installed.
for _module in (css, picks, tree):
    cloudpickle.register_pickle_by_value(_module)
