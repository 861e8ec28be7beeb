"""Operators that turn a text corpus into training data for language models.

Nothing else in the library depends on this package. It is pickled by value and shipped with each
job, so executors need only the third-party dependencies of the ``llm`` extra.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
