"""Operators that prepare text corpora for language-model training.

Every operator takes and returns DataFrames and works on a table of documents
(``doc_id``, ``text`` and any other columns) unless its module says otherwise.
"""

import sys

from pyspark import cloudpickle

# Functions that run inside tasks travel with the tasks, so executors need no copy of this library.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
