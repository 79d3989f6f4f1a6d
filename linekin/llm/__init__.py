"""Text corpus preparation for language model training: extraction, filtering, deduplication and layout."""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors do not need the library installed. If task code references a
# module object, the entire module is serialised, so that module must not import anything from outside this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
