"""Place labelling: home, then work among the remaining cells, then other.

A cell gets at most one tag per user.  The step-by-step operators
(``home_places`` ... ``all_places``) apply the rules one at a time with
joins; ``label_stays`` applies all three in one pass of windows keyed by
``uid`` over the stays and is what the products use.  Both give the same
places.

Rules (thresholds are config parameters):

* home: ``rank_night <= max_homes`` and night seconds per active day at
  least ``home_seconds_per_day``; tag ``H_<rank_night - 1>``;
* work: among non-home cells, ``rank_day <= max_works`` and day seconds
  (from all days) per active weekday at least ``work_seconds_per_weekday``;
  tag ``W_<rank_day - 1>``; a home is not required;
* other: among the remaining cells, dense rank of the larger of day and
  night seconds ``<= max_other_rank``; tied cells share a tag, so a user may
  have more than ``max_other_rank`` others; tag ``O_<rank - 1>``.

Only eligible users are labelled, but the intermediate rankings cover all.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dwellkit.config import StayConfig
from dwellkit.operators.dwell import day_night_split

CELL = ["uid", "loncol", "latcol"]
PLACE_COLUMNS = ["uid", "loncol", "latcol", "tag_type", "activity_tag"]
DWELL_COLUMNS = ["uid", "loncol", "latcol", "duration_day", "duration_night"]


def _tag(prefix: str, rank: Column) -> Column:
    return F.concat(F.lit(prefix + "_"), (rank - 1).cast("string"))


def _labelled(df: DataFrame, prefix: str, rank: str) -> DataFrame:
    return df.select("uid", "loncol", "latcol", F.lit(prefix).alias("tag_type"),
                     _tag(prefix, F.col(rank)).alias("activity_tag"))


def home_places(ranks: DataFrame, eligible: DataFrame, cfg: StayConfig) -> DataFrame:
    """Up to ``max_homes`` home cells per eligible user."""
    homes = (ranks.join(eligible.select("uid", "days_count"), "uid")
             .filter((F.col("rank_night") <= cfg.max_homes)
                     & (F.col("duration_night") / F.col("days_count") >= cfg.home_seconds_per_day)))
    return _labelled(homes, "H", "rank_night")


def non_home_cells(dwell: DataFrame, homes: DataFrame) -> DataFrame:
    """Dwell rows whose cell is not a home of its user (all users)."""
    return dwell.select(*DWELL_COLUMNS).join(homes.select(*CELL), CELL, "left_anti")


def work_ranks(non_home: DataFrame) -> DataFrame:
    """Rank the remaining cells by day seconds, descending, ties by cell."""
    rank = F.row_number().over(
        Window.partitionBy("uid").orderBy(F.col("duration_day").desc(), "loncol", "latcol"))
    return non_home.select("uid", "loncol", "latcol", "duration_day", rank.alias("rank_day"))


def work_places(ranks: DataFrame, weekdays: DataFrame, eligible: DataFrame,
                cfg: StayConfig) -> DataFrame:
    """Up to ``max_works`` work cells per eligible user with an active weekday."""
    works = (ranks.join(weekdays, "uid").join(eligible.select("uid"), "uid", "left_semi")
             .filter((F.col("rank_day") <= cfg.max_works)
                     & (F.col("duration_day") / F.col("showdays_work")
                        >= cfg.work_seconds_per_weekday)))
    return _labelled(works, "W", "rank_day")


def unassigned_cells(dwell: DataFrame, homes: DataFrame, works: DataFrame) -> DataFrame:
    """Dwell rows whose cell is neither a home nor a work place of its user."""
    taken = homes.select(*CELL).unionByName(works.select(*CELL))
    return dwell.select(*DWELL_COLUMNS).join(taken, CELL, "left_anti")


def _larger_dwell() -> Column:
    return F.greatest(F.col("duration_day"), F.col("duration_night"))


def other_ranks(unassigned: DataFrame) -> DataFrame:
    """Dense rank, descending, of the larger of day and night seconds (ties share)."""
    rank = F.dense_rank().over(Window.partitionBy("uid").orderBy(_larger_dwell().desc()))
    return unassigned.select("uid", "loncol", "latcol", rank.alias("rank_daynight"))


def other_places(ranks: DataFrame, eligible: DataFrame, cfg: StayConfig) -> DataFrame:
    """Other frequent cells of eligible users: ``rank_daynight <= max_other_rank``."""
    others = (ranks.join(eligible.select("uid"), "uid", "left_semi")
              .filter(F.col("rank_daynight") <= cfg.max_other_rank))
    return _labelled(others, "O", "rank_daynight")


def all_places(homes: DataFrame, works: DataFrame, others: DataFrame) -> DataFrame:
    """All labelled cells: ``uid, loncol, latcol, activity_tag``, unique on the cell."""
    cols = ["uid", "loncol", "latcol", "activity_tag"]
    return homes.select(*cols).unionByName(works.select(*cols)).unionByName(others.select(*cols))


def label_stays(stays: DataFrame, cfg: StayConfig) -> DataFrame:
    """All three labelling rules applied to the stay rows themselves.

    ``stays`` is ``extract_stays`` output.  Every stay row gets its cell's
    totals (``duration_day``, ``duration_night``), its user's coverage
    (``days_count``, ``grids_count``, ``showdays_work``, ``eligible``), the
    cell ranks and the cell's ``tag_type`` / ``activity_tag`` (NULL when
    unlabelled); ``cell_row`` marks one row per cell.

    Only windows partitioned by ``uid`` are used -- no joins and no second
    pass over the stays -- so on stays partitioned by ``uid`` the whole
    labelling runs inside the tasks that found the stays.  Ranks over stay
    rows equal ranks over cells: ``dense_rank`` ordered by (measure, cell)
    counts distinct cells.  A window partition holds one user's stays,
    bounded by the slots of the period.
    """
    cell = Window.partitionBy("uid", "loncol", "latcol")
    cell_in_time = cell.orderBy("stime")
    user = Window.partitionBy("uid")

    def cell_rank(measure: Column, *part: str) -> Column:
        return F.dense_rank().over(
            Window.partitionBy("uid", *part).orderBy(measure.desc(), "loncol", "latcol"))

    d = (day_night_split(stays, cfg)
         .withColumn("duration_day", F.sum("day_seconds").over(cell))
         .withColumn("duration_night", F.sum("night_seconds").over(cell))
         .withColumn("cell_row", F.row_number().over(cell_in_time) == 1)
         .withColumn("_dates", F.collect_set(F.to_date("stime")).over(user))
         .withColumn("days_count", F.size("_dates").cast("long"))
         .withColumn("showdays_work", F.size(F.filter("_dates", lambda x: F.dayofweek(x).between(2, 6)))
                     .cast("long"))
         .withColumn("grids_count", F.sum(F.col("cell_row").cast("long")).over(user))
         .drop("_dates")
         .withColumn("eligible", (F.col("days_count") >= cfg.min_days)
                     & (F.col("grids_count") >= cfg.min_cells))
         .withColumn("rank_day", cell_rank(F.col("duration_day")))
         .withColumn("rank_night", cell_rank(F.col("duration_night"))))
    is_home = (F.col("eligible") & (F.col("rank_night") <= cfg.max_homes)
               & (F.col("duration_night") / F.col("days_count") >= cfg.home_seconds_per_day))
    d = d.withColumn("is_home", is_home)
    d = d.withColumn("work_rank", F.when(~F.col("is_home"), cell_rank(F.col("duration_day"), "is_home")))
    is_work = (F.col("eligible") & ~F.col("is_home") & (F.col("showdays_work") > 0)
               & (F.col("work_rank") <= cfg.max_works)
               & (F.try_divide(F.col("duration_day"), F.col("showdays_work"))
                  >= cfg.work_seconds_per_weekday))
    d = d.withColumn("is_work", F.coalesce(is_work, F.lit(False)))
    d = d.withColumn("is_taken", F.col("is_home") | F.col("is_work"))
    other_rank = F.dense_rank().over(
        Window.partitionBy("uid", "is_taken").orderBy(_larger_dwell().desc()))
    d = d.withColumn("other_rank", F.when(~F.col("is_taken"), other_rank))
    is_other = F.col("eligible") & ~F.col("is_taken") & (F.col("other_rank") <= cfg.max_other_rank)
    tag_type = (F.when(F.col("is_home"), F.lit("H"))
                .when(F.col("is_work"), F.lit("W"))
                .when(is_other, F.lit("O")))
    activity_tag = (F.when(F.col("is_home"), _tag("H", F.col("rank_night")))
                    .when(F.col("is_work"), _tag("W", F.col("work_rank")))
                    .when(is_other, _tag("O", F.col("other_rank"))))
    return d.select("uid", "stime", "etime", "loncol", "latcol", "duration", "rank",
                    "duration_day", "duration_night", "days_count", "grids_count",
                    "showdays_work", "eligible", "cell_row",
                    F.col("rank_day").cast("int").alias("rank_day"),
                    F.col("rank_night").cast("int").alias("rank_night"),
                    F.col("work_rank").cast("int").alias("work_rank"),
                    F.col("other_rank").cast("int").alias("other_rank"),
                    tag_type.alias("tag_type"), activity_tag.alias("activity_tag"))


def labelled_cells(labelled_stays: DataFrame) -> DataFrame:
    """One row per user and cell of ``label_stays`` output."""
    return (labelled_stays.filter(F.col("cell_row"))
            .select(*DWELL_COLUMNS, "rank_day", "rank_night", "work_rank", "other_rank",
                    "tag_type", "activity_tag"))


def places_of(labelled: DataFrame, tag_type: str | None = None) -> DataFrame:
    """Labelled cells of ``label_cells`` output, optionally of one kind."""
    rows = labelled.filter(F.col("activity_tag").isNotNull())
    if tag_type is not None:
        rows = rows.filter(F.col("tag_type") == tag_type)
    return rows.select(*PLACE_COLUMNS)
