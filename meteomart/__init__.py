"""meteomart: weather-and-sales analytics on Spark.

The library turns stored weather-service replies, station observations and
store sales exports into a daily weather-sales history, cleans it, derives
rolling, lag and calendar features per store series, analyses monthly trends,
correlations and best sales days, and trains and compares linear and
random-forest sales models.  Every step is a function from DataFrames to
DataFrames, so Catalyst plans the whole job and the work is spread over the
cluster.
"""

import sys

from pyspark import cloudpickle

# Functions that run inside Python tasks (archive unpacking, per-series
# solves) are shipped by value, so executors need only PySpark and NumPy,
# not an installed copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

__all__ = ["session"]
