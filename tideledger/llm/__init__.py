"""Operators that prepare a text corpus for training language models.

Nothing else in the library imports this package. Its operators share these conventions:

* The input has a string column ``text`` and, where documents are compared, a long column ``doc_id``.
* Null text is treated as an empty string. Text is never truncated.
* Each input row produces one output row, including duplicates. Empty input produces empty output.
* Operators that add columns overwrite existing columns of the same name and preserve all others.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors don't need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
