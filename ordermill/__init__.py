"""ordermill: order-data ETL and sales analytics as Spark DataFrame jobs.

Every operator is a function from DataFrames to a DataFrame, declared with the
DataFrame API so that Catalyst can prune columns, push filters into the scan and
plan partial aggregation. Only sinks and pipeline runs trigger work on the data.
"""

import sys

__version__ = "0.1.0"


def _ship_by_value() -> None:
    """Pickle this package's functions by value, so Python tasks (workbook
    codec) run on executors where the package is not installed."""
    try:
        from pyspark import cloudpickle
    except ImportError:
        return
    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_ship_by_value()
