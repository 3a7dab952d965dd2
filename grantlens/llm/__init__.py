"""Operators that turn a text corpus into training data for language models.

Documents are rows with a bigint `doc_id` and a string `text`. Nothing else in the library depends on
this subpackage.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
