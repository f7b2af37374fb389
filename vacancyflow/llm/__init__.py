"""Operators that turn a web corpus into training data for language models.

The rest of the library does not depend on this package. Its task functions are pickled by value, so
executors need NumPy, PyArrow, xxhash, tiktoken and tokenizers installed, but not this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
