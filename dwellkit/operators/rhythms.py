"""Groups of users with a similar daily rhythm."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dwellkit.operators.schedules import hour_pieces
from dwellkit.sources.storage import durable

KINDS = ("H", "W", "O")


def rhythm_profiles(tagged: DataFrame) -> DataFrame:
    """``uid, profile``: for each clock hour, the shares of tagged time at home, at work and elsewhere.

    The 72 numbers are ordered by hour, then kind; hours without tagged time have zeros.
    """
    per_hour = (hour_pieces(tagged, "uid", "activity_tag").groupBy("uid", "hour")
                .agg(*[F.sum(F.when(F.col("activity_tag").startswith(k), F.col("seconds")).otherwise(0)).alias(k) for k in KINDS]))
    total = sum(F.col(k) for k in KINDS)
    return per_hour.groupBy("uid").agg(F.array(*[
        F.coalesce(F.max(F.when(F.col("hour") == hour, F.col(k) / total)), F.lit(0.0)) for hour in range(24) for k in KINDS]).alias("profile"))


def daily_rhythm_groups(tagged: DataFrame, groups: int = 5, starts: int = 12) -> tuple[DataFrame, DataFrame]:
    """Put users into ``groups`` groups with small squared distances from the group's mean profile.

    The first result has ``uid, group_no, distance`` (1 is the largest group; distance
    to the group's mean), the second ``group_no, users, profile``.  Equal profiles are
    clustered as one weighted point, so they share a group; with no more distinct
    profiles than groups, each is its own.  Otherwise k-means runs from ``starts``
    different seeds and the grouping with the least sum of squares is kept, since a single
    start can end far from the best one.
    """
    profiles = durable(rhythm_profiles(tagged))
    points = durable(profiles.groupBy("profile").agg(F.count("*").cast("double").alias("users"))
                     .withColumn("vector", array_to_vector("profile")))
    if points.count() <= groups:
        found = points.select("profile", F.xxhash64("profile").alias("cluster"))
    else:
        models = (KMeans(k=groups, seed=seed, maxIter=100, tol=1e-6, featuresCol="vector", weightCol="users",
                         predictionCol="cluster").fit(points) for seed in range(starts))
        best = min(models, key=lambda model: model.summary.trainingCost)
        found = best.transform(points).select("profile", F.col("cluster").cast("long").alias("cluster"))
    placed = durable(profiles.join(found, "profile"))
    width = 24 * len(KINDS)
    means = placed.groupBy("cluster").agg(F.count("*").alias("users"), F.array(*[F.avg(F.col("profile")[k]) for k in range(width)]).alias("mean"))
    ordered = means.orderBy(F.desc("users"), "cluster").collect()  # one row per group
    described = tagged.sparkSession.createDataFrame([(r["cluster"], k + 1, r["users"], r["mean"]) for k, r in enumerate(ordered)],
                                                    "cluster long, group_no int, users long, mean array<double>")
    squares = F.aggregate(F.zip_with("profile", "mean", lambda p, m: (p - m) * (p - m)), F.lit(0.0), lambda total, x: total + x)
    users = placed.join(F.broadcast(described), "cluster").select("uid", "group_no", F.sqrt(squares).alias("distance"))
    return users, described.select("group_no", "users", F.col("mean").alias("profile"))
