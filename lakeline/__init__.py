"""lakeline: spec-driven batch ETL, topic ingest, workbook loading and model training on Spark.

Every operator is a plain function from DataFrame to DataFrame (or a Column expression), so
Catalyst sees one declarative plan per job.  Only sinks, streams and model fitting execute.
"""

__version__ = "0.1.0"


def _ship_by_value() -> None:
    """Pickle this package's functions by value, so Python tasks run without installing it.

    Executors then receive the workbook parser and data source with each task; a cluster that
    has the package installed simply ignores the extra bytes.
    """
    import sys

    try:
        from pyspark import cloudpickle
    except ImportError:
        return
    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_ship_by_value()
