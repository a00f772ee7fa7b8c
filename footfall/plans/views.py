"""Named views for ad hoc SQL over probes, visits and people flow."""

from __future__ import annotations

from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession


@contextmanager
def views(spark: SparkSession, cache: bool = True, **tables: DataFrame):
    """Register ``tables`` as temporary views for the block, cached if asked.

    The usual names are ``data`` (probes), ``visit`` (visits) and
    ``people_flow``. On exit the cached data is released and the views are
    dropped; DataFrames built inside the block stay valid.
    """
    cached = []
    try:
        for name, df in tables.items():
            if cache:
                df = df.persist()
                cached.append(df)
            df.createOrReplaceTempView(name)
        yield spark
    finally:
        for name in tables:
            spark.catalog.dropTempView(name)
        for df in cached:
            df.unpersist()
