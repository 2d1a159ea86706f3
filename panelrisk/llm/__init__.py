"""Text corpus preprocessing for language model training: filtering, deduplication, packing and token files.

Operators take a DataFrame with an integer ``doc_id`` and a ``text`` column. Each operator documents how it handles
nulls, duplicate rows and extra columns. Text is never truncated, and empty input produces empty output.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so executors only need its dependencies installed, not the package itself.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
