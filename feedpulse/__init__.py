"""feedpulse: product analytics over feed and messenger event logs on Spark.

The package turns append-only event logs into daily KPI reports, segment
tables, interval monitoring with anomaly alerts (batch and Structured
Streaming), A/B and A/A experiment statistics, counterfactual impact
estimates and damped-local-trend forecasts with backtests.

Every analysis is a function from DataFrames to a lazy DataFrame; the
``run_*`` functions in :mod:`feedpulse.plans` wire them to a folder of
Parquet tables.
"""

__all__ = ["session", "sources", "functions", "operators", "plans", "streaming", "models"]


def _ship_by_value() -> None:
    """Send this package's functions to Python workers by value.

    Grouped-map fits run in Python workers, which may not have the package
    installed; pickling its functions by value makes the job self-contained.
    """
    import sys

    try:
        from pyspark import cloudpickle
    except ImportError:
        return
    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_ship_by_value()
