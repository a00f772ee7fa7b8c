"""Intermediate tables in the shared folder, deleted as soon as nothing reads them."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame

from footfall.plans.session import discard, new_folder


class Scratch:
    """Writes tables that a job needs more than once and deletes them by name."""

    def __init__(self, spark):
        self.spark = spark
        self.paths: dict[str, str] = {}

    def keep(self, df: DataFrame, name: str) -> DataFrame:
        """Write ``df`` and read it back; an earlier table of that name is deleted afterwards."""
        path = new_folder(self.spark, name)
        df.write.parquet(path)
        old = self.paths.pop(name, None)
        self.paths[name] = path
        if old:
            discard(self.spark, old)
        return self.spark.read.schema(df.schema).parquet(path)

    def drop(self, *names: str) -> None:
        for name in names:
            discard(self.spark, self.paths.pop(name))


@contextmanager
def scratch(spark) -> Iterator[Scratch]:
    """A scratch space whose tables go away if the job fails.

    After success the tables that the result still reads stay in the shared
    work folder; drop the others by name.
    """
    space = Scratch(spark)
    try:
        yield space
    except BaseException:
        space.drop(*list(space.paths))
        raise
