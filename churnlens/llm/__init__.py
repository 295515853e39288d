"""Operators that prepare text corpora for training language models.

Functions of this subpackage run inside Python workers, so they are pickled by
value: executors need the third-party libraries but not this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
