"""quarry: Spark-native jobs for versioned tables, keyed tables, command logs,
file ingest, account secrets, retrieval and knowledge graphs.

Every public function takes and returns Spark DataFrames (or takes a
SparkSession and a data folder, for the named jobs in ``quarry.plans``).

Functions of this package that run inside Python workers (pandas UDFs and
``mapInPandas`` steps) are shipped with the task by value, so executors do not
need the package installed.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
