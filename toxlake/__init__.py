"""Spark jobs for chemical-toxicity data: work-list ingest, JSON mining,
source harmonisation, profiling, feature encoding and linear models.

Every operator takes and returns Spark DataFrames; the query functions in
:mod:`toxlake.plans` read the Parquet tables of one data folder and return
the result of one job.
"""

__version__ = "0.1.0"

import sys as _sys

from pyspark import cloudpickle as _cloudpickle

# Python functions of this package that run inside tasks (Pandas UDFs) are
# pickled by value, so executors need no installed copy of the package.
_cloudpickle.register_pickle_by_value(_sys.modules[__name__])
