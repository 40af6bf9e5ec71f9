"""Joins that stay balanced when one key has a large share of the rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A key is common if more than one row in so many has it, so there are fewer common keys than this.
COMMON = 1000


def join_spread(rows: DataFrame, lookup: DataFrame, key: str) -> DataFrame:
    """Inner join of ``rows`` with ``lookup``, which has each ``key`` at most once.

    The few common keys are broadcast, so their rows stay where they are; all others
    meet in a shuffle.  ``rows`` is read three times and should be stored.
    """
    limit = rows.count() / COMMON
    common = F.broadcast(rows.groupBy(key).count().where(F.col("count") > limit).select(key))
    near = F.broadcast(lookup.join(common, key, "left_semi"))
    return rows.join(near, key).unionByName(rows.join(common, key, "left_anti").join(lookup, key))
