"""Operators that prepare a text corpus for training language models.

They take documents with ``doc_id`` and ``text`` columns and share these conventions:

- A *word* is a run of characters other than ASCII whitespace. Null text has no words.
- Other columns pass through, unless an output column of the same name overwrites them.
- Documents are ordered by ``doc_id``, nulls last. Different texts with the same id are distinct
  documents, ordered by text hash. Rows with the same id and text count as one document.
- Empty input produces an empty result with the usual schema.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors don't need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
