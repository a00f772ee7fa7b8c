"""Joins of rows with one row for each group, when a group may hold a large part of all rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A group is large from this part of all rows on, so there are at most as many large ones.
LARGE_PART = 1000


def join_groups(rows: DataFrame, groups: DataFrame, key: str, total: int) -> DataFrame:
    """Inner join of ``rows`` with ``groups``, which has each ``key`` once and no null one.

    ``groups`` says in ``members`` how many of the ``total`` rows have the
    key; that column is left out of the result. Large groups, of which there
    are at most ``LARGE_PART``, are sent to the rows; only rows of the others
    are shuffled, so no task gets a whole large group.
    """
    is_large = F.col("members") * LARGE_PART > total
    large = groups.where(is_large).drop("members")
    near = rows.join(F.broadcast(large), key)
    far = rows.join(F.broadcast(large.select(key)), key, "left_anti").join(groups.where(~is_large).drop("members"), key)
    return near.unionByName(far)
