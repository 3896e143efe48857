"""epiframe: daily outbreak counts by country and continent, analysed with Spark."""

import sys as _sys

from pyspark import cloudpickle as _cloudpickle

__version__ = "0.1.0"

# Functions sent to Python workers (pandas UDFs, grouped maps, file writers)
# travel by value, so executors need only PySpark, pandas, numpy and pyarrow,
# not this package.
_cloudpickle.register_pickle_by_value(_sys.modules[__name__])
