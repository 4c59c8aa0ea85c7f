"""Text corpus preprocessing for language model training: filtering, deduplication and encoding.

Nothing else in the library imports this package. Unless an operator documents otherwise, its input
has ``doc_id`` and ``text`` columns, null text is treated as empty, and a *word* is a sequence of
characters other than ASCII whitespace.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
