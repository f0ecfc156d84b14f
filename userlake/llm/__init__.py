"""Operators that turn a raw text corpus and its embeddings into training data for language models.

Text operators read the ``doc_id`` and ``text`` columns; vector operators read ``vec_id`` and ``embedding``.
Columns added by an operator overwrite input columns of the same name.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors need only this package's dependencies, not the package itself.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
