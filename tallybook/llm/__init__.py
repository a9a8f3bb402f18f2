"""Operators that prepare a text corpus for training language models. Nothing else in Tallybook depends on them."""

import sys

from pyspark import cloudpickle

# Pickle this package by value so it ships with each task and does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
