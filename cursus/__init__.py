"""Higher-education admissions and graduate-employment analytics on Spark.

Queries and jobs are functions of ``(spark, source)``, where ``source`` is a folder of Parquet
tables, the root of a warehouse, or tables that are already open. The README lists them.
"""

import sys

from pyspark import cloudpickle

__version__ = "0.2.0"

# Pickle this package by value so that it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
