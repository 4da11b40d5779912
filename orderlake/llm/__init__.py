"""Operators for preparing language-model training text.

Each module holds one operator with a general interface on DataFrames, and a job
``(spark, root) -> DataFrame`` that applies it to the tables under ``root``. Nothing
outside this package imports it.
"""

import sys

from pyspark import cloudpickle

# Ship this package's code with the tasks, so Python workers need not have it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
