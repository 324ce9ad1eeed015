"""Operators that prepare text corpora for language-model training.

Each module holds one operator with a general DataFrame interface and, below
it, the job of ``(spark, data_dir)`` that runs it over a whole table.

Functions that run inside Python tasks are sent along with the task, so the
executors need no installed copy of this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
