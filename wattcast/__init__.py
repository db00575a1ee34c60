"""wattcast: demand forecasting and what-if scenarios for many series at once, on Spark.

Every job is a function from DataFrames (or a folder of Parquet tables) to a DataFrame.
Feature building, point prediction, reports and scenario evaluation are plain Spark SQL
plans; only the model fit, the interval draws and the trial proposals run numpy inside
Spark groups (one series or series-fold per group).
"""

__all__ = ["session", "sources", "functions", "operators", "plans", "streaming"]


def _ship_by_value() -> None:
    # Python workers may not have this package installed (a cluster, or a worker started
    # from another folder), so functions of the package travel with the tasks by value.
    import sys

    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_ship_by_value()
