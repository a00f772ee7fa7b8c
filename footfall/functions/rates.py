"""Ratios of counts and JSON rendering of rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def rate(n, d) -> Column:
    """``n / d`` rounded half up to two decimals, as a double.

    Computed on integers as ``(200 n + d) div (2 d) / 100`` so the rounding
    is exact for counts; null when ``d`` is 0 or null.
    """
    n = F.col(n) if isinstance(n, str) else n
    d = F.col(d) if isinstance(d, str) else d
    hundredths = F.try_divide(F.lit(200) * n + d, F.nullif(F.lit(2) * d, F.lit(0)))
    return (F.floor(hundredths) / F.lit(100.0)).cast("double")


_JSON_OPTIONS = {"ignoreNullFields": "false"}


def json_value(df: DataFrame) -> Column:
    """Every column of ``df`` as one compact JSON object, in schema order."""
    return F.to_json(F.struct(*[F.col(c) for c in df.columns]), _JSON_OPTIONS)


def json_records(df: DataFrame) -> DataFrame:
    """One ``value`` string per row: the row rendered as a JSON object.

    Null fields are written out as ``null`` rather than dropped.
    """
    return df.select(json_value(df).alias("value"))
