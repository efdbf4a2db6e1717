"""Clickstream sessionization, session reporting, record dedup and document ingestion on Spark.

Subpackages:

- ``functions``: column expressions (time parsing, epoch arithmetic, field splitting, JSON text).
- ``operators``: DataFrame-to-DataFrame building blocks (sessionize, gaps and ranks, dedup,
  reports, nested documents, JSON parsing).
- ``sources``: readers and writers (landed files, external and catalog tables, document stores,
  message streams).
- ``streaming``: micro-batch ingestion of JSON messages into document stores.
- ``plans``: the named jobs, each a function of ``(spark, data_dir)`` returning a DataFrame.
"""

__all__ = ["functions", "operators", "sources", "streaming", "plans"]

import sys as _sys

try:
    # Ship this package's functions to Python workers by value, so executors need no copy of it.
    from pyspark import cloudpickle as _cloudpickle

    _cloudpickle.register_pickle_by_value(_sys.modules[__name__])
except ImportError:
    pass
