"""Sequences of places that many days have in common."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dwellkit.sources.storage import durable


def day_sequences(tagged: DataFrame) -> DataFrame:
    """``uid, places, days``: how many days of a user have this sequence of tags.

    A stay belongs to every date that it touches (its end is not part of it).  Tags
    are in the order of the stays; equal neighbours count as one.
    """
    last = F.to_date(F.col("etime") - F.expr("INTERVAL '0.000001' SECOND"))
    stays = tagged.select("uid", "stime", "activity_tag",
                          F.explode(F.sequence(F.to_date("stime"), F.greatest(last, F.to_date("stime")))).alias("day"))
    day = stays.groupBy("uid", "day").agg(F.array_sort(F.collect_list(F.struct("stime", "activity_tag")))["activity_tag"].alias("tags"))
    places = F.filter("tags", lambda tag, k: (k == 0) | (tag != F.get("tags", k - 1)))
    return day.select("uid", places.alias("places")).groupBy("uid", "places").agg(F.count("*").alias("days"))


def frequent_day_patterns(tagged: DataFrame, share: float = 0.01) -> DataFrame:
    """Patterns of tags that at least ``share`` of all user days contain in this order.

    Returns ``pattern`` (tags joined by ``>``), ``places``, ``user_days`` and ``users``.
    Other places may lie between those of a pattern.  Patterns grow by one place a
    round: each day keeps the first place where a frequent pattern ends in it, and
    every tag behind that place extends the pattern.  Only extensions of frequent
    patterns can be frequent, so the search ends when none is left.

    The frequent patterns are few however many users there are, so they are sent to the
    days: most days share the common patterns, and joined by pattern they would all meet
    in one task.
    """
    days = durable(day_sequences(tagged))
    total = days.agg(F.sum("days")).first()[0] or 0
    ends = days.select("uid", "days", "places", F.lit("").alias("pattern"), F.lit(0).alias("length"), F.lit(0).alias("at"))
    found = []
    while True:
        rest = F.slice("places", F.col("at") + 1, F.size("places"))
        step = F.explode(F.array_distinct(rest)).alias("next")
        grown = (ends.select("uid", "days", "places", "pattern", "length", "at", rest.alias("rest"), step)
                 .select("uid", "days", "places", F.concat_ws(">", F.nullif("pattern", F.lit("")), "next").alias("pattern"),
                         (F.col("length") + 1).alias("length"), (F.col("at") + F.array_position("rest", F.col("next"))).cast("int").alias("at")))
        grown = durable(grown)
        counts = (grown.groupBy("pattern", "length", "uid").agg(F.sum("days").alias("days"))
                  .groupBy("pattern", F.col("length").alias("places")).agg(F.sum("days").alias("user_days"), F.count("*").alias("users")))
        frequent = durable(counts.where(F.col("user_days") >= share * total))
        found.append(frequent)
        if frequent.isEmpty():
            return reduce(DataFrame.unionByName, found)
        ends = grown.join(F.broadcast(frequent.select("pattern")), "pattern", "left_semi")
