"""Operators that prepare a text corpus for training language models.

Spark partitions, shuffles and joins the rows; within each task, NumPy processes texts in batches.
This package is pickled by value and shipped with each job, so executors need only its dependencies.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
