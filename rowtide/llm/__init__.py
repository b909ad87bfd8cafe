"""Operators that turn a raw crawl into training data for language models.

Each operator takes and returns DataFrames. :mod:`rowtide.llm.plans` applies them to a folder of
tables. Nothing else in rowtide depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors do not need rowtide installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
