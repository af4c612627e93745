"""Operators that prepare text and embeddings for training language models.

Functions that run in Python workers travel with their job, so executors need
the libraries these operators import, but not this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
