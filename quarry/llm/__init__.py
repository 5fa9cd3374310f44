"""Operators that prepare text, pages, vectors and chats as training data."""

import sys

from pyspark import cloudpickle

# Functions travel to the executors with their tasks, so this package need not be installed there.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
