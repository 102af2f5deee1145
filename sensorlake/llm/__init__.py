"""Operators that prepare a text corpus for training language models. See README.md here."""

import sys

from pyspark import cloudpickle

# Pickle the NumPy functions by value so that executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
