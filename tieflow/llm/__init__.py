"""Operators that turn a text corpus into training data: filtering, deduplication, scoring, search, mixing and packing.

Documents are rows with a ``doc_id`` and a ``text``, and vectors are rows with a ``vec_id`` and an ``embedding``. The
package is pickled by value, so executors need NumPy, PyArrow, xxhash and tokenizers but no copy of this library.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
