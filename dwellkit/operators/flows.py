"""Flows between a user's places: who lives here and works there.

Pairs and triples are per-user combinations (a user has at most
``max_homes`` homes and ``max_works`` works, so a user contributes at most
``max_homes * max_works`` pairs, times their other places for triples).
The counts aggregate across users by cell and tag; the aggregation is
partial before its shuffle, so a popular cell pair costs no more than a
rare one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PAIR_KEYS = ["wloncol", "wlatcol", "wtype", "hloncol", "hlatcol", "htype"]
TRIPLE_KEYS = ["hloncol", "hlatcol", "htype", "wloncol", "wlatcol", "wtype",
               "oloncol", "olatcol", "otype"]


def _as(places: DataFrame, p: str) -> DataFrame:
    return places.select("uid", F.col("loncol").alias(f"{p}loncol"),
                         F.col("latcol").alias(f"{p}latcol"),
                         F.col("activity_tag").alias(f"{p}type"))


def home_work_pairs(homes: DataFrame, works: DataFrame) -> DataFrame:
    """Every home of a user with every work place of the same user."""
    return (_as(homes, "h").join(_as(works, "w"), "uid")
            .select("uid", "hloncol", "hlatcol", "htype", "wloncol", "wlatcol", "wtype"))


def _kind_list(kind: str):
    place = F.struct(F.col("loncol").alias("loncol"), F.col("latcol").alias("latcol"),
                     F.col("activity_tag").alias("tag"))
    return F.collect_list(F.when(F.col("tag_type") == kind, place)).alias(kind)


def _exploded(per_user: DataFrame, *kinds: str) -> DataFrame:
    df = per_user
    for k in kinds:
        df = df.withColumn(k, F.explode(k))
    cols = ["uid"]
    for k in kinds:
        p = k.lower()
        cols += [F.col(f"{k}.loncol").alias(f"{p}loncol"), F.col(f"{k}.latcol").alias(f"{p}latcol"),
                 F.col(f"{k}.tag").alias(f"{p}type")]
    return df.select(*cols)


def pairs_from_places(labelled: DataFrame) -> DataFrame:
    """``home_work_pairs`` from labelled cells without a self-join.

    Each user's homes and works (at most ``max_homes`` and ``max_works``)
    are gathered into two short lists by one aggregation keyed by ``uid`` and
    crossed by exploding them, so the lineage is read once.
    """
    per_user = (labelled.filter(F.col("tag_type").isin("H", "W"))
                .groupBy("uid").agg(_kind_list("H"), _kind_list("W")))
    return _exploded(per_user, "H", "W").select(
        "uid", "hloncol", "hlatcol", "htype", "wloncol", "wlatcol", "wtype")


def triples_from_places(labelled: DataFrame) -> DataFrame:
    """``home_work_other_triples`` from labelled cells without self-joins.

    The lists are bounded by the user's homes, works and labelled cells.
    """
    per_user = (labelled.filter(F.col("tag_type").isNotNull())
                .groupBy("uid").agg(_kind_list("H"), _kind_list("W"), _kind_list("O")))
    return _exploded(per_user, "H", "W", "O").select("uid", *TRIPLE_KEYS)


def home_work_flows(pairs: DataFrame) -> DataFrame:
    """Users per (work cell and tag, home cell and tag); counts of 1 are kept."""
    return (pairs.groupBy(*PAIR_KEYS).agg(F.count("uid").alias("count"))
            .select("count", *PAIR_KEYS))


def home_work_other_triples(pairs: DataFrame, others: DataFrame) -> DataFrame:
    """Every home-work pair of a user with every other place of that user."""
    return (pairs.join(_as(others, "o"), "uid")
            .select("uid", *TRIPLE_KEYS))


def home_work_other_flows(triples: DataFrame) -> DataFrame:
    """Users per home, work and other cell-and-tag triple."""
    return (triples.groupBy(*TRIPLE_KEYS).agg(F.count("uid").alias("count"))
            .select("count", *TRIPLE_KEYS))
