"""Operators for preparing a text corpus: finding copies and near copies,
scoring, scanning, mixing, tokenising and packing documents.

Every operator takes DataFrames with an id and a text column and returns a
DataFrame. The functions that run in Python workers are pickled by value, so
the executors need not have this package installed.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
