"""Operators that turn raw documents, pages and embeddings into training data.

Nothing else in the library imports this package. Its task code is pickled by value with each job, so
executors need only the third-party packages of the ``llm`` extra, not the library itself.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
