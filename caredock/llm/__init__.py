"""Training-data operators over document and embedding tables.

Each module holds one operator: functions that take and return DataFrames,
and a ``*_job(spark, root)`` form that reads ``<root>/documents.parquet`` (or
``embeddings.parquet``, ``labels.parquet``) and returns the operator's result.
"""

import sys

from pyspark.cloudpickle import cloudpickle

# Tasks carry this package's functions with them, so executors need not have it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
