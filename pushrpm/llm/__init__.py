"""Operators that prepare large text collections for training language models.

Each module holds one operator on a ``documents``-like DataFrame; the runnable
queries on a table folder are in :mod:`pushrpm.llm.corpus_queries`.
"""

import sys

from pyspark import cloudpickle

# Functions that run in tasks travel with the job, so executors need no copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
