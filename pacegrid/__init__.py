"""Regional physical-activity indicators on Apache Spark.

Every job takes ``(spark, source, ...)`` and returns a DataFrame; see ``pacegrid.jobs`` for the
registry. ``source`` is a directory of Parquet tables, a mapping of table names to DataFrames, or a
``Tables`` object that combines the two.
"""

import sys

from pyspark import cloudpickle

from pacegrid.session import build_session
from pacegrid.sources.tables import Tables

# Pickle by value so code ships with each task and executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

__all__ = ["Tables", "build_session"]
