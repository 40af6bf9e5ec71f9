"""Dwell time per cell and how well each user is covered.

Every grouping here has ``uid`` among its keys, so on data already
partitioned by ``uid`` (the stays) none of them shuffles again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dwellkit.config import StayConfig
from dwellkit.functions.clock import daytime_seconds

CELL = ["uid", "loncol", "latcol"]


def day_night_split(stays: DataFrame, cfg: StayConfig) -> DataFrame:
    """Add ``day_seconds`` and ``night_seconds`` to each stay.

    Day is the overlap with daytime on the start date and the next
    ``day_windows - 1`` dates; all the rest, including daytime from the
    date after those on, is night.
    """
    day = daytime_seconds(F.col("stime"), F.col("duration"),
                          cfg.day_start_seconds, cfg.day_end_seconds, cfg.day_windows)
    keep = ["uid", "stime", "etime", "loncol", "latcol", "duration"]
    return (stays.select(*keep, *[c for c in stays.columns if c == "rank"])
            .withColumn("day_seconds", day)
            .withColumn("night_seconds", F.col("duration") - F.col("day_seconds")))


def cell_dwell(split: DataFrame) -> DataFrame:
    """Total day and night seconds per user and cell (all users)."""
    return (split.groupBy(*CELL)
            .agg(F.sum("day_seconds").alias("duration_day"),
                 F.sum("night_seconds").alias("duration_night")))


def _rank_by(measure: str):
    return F.row_number().over(Window.partitionBy("uid").orderBy(F.col(measure).desc(), "loncol", "latcol"))


def dwell_ranks(dwell: DataFrame) -> DataFrame:
    """Rank a user's cells by day and by night seconds, descending.

    Ties are broken by ``loncol`` then ``latcol`` ascending, so ranks are
    1, 2, ... with no shared values.
    """
    return dwell.select("uid", "loncol", "latcol", "duration_day", "duration_night",
                        _rank_by("duration_day").alias("rank_day"),
                        _rank_by("duration_night").alias("rank_night"))


def cells_per_user(stays: DataFrame) -> DataFrame:
    """``grids_count``: distinct cells with a stay, per user."""
    return stays.groupBy("uid").agg(F.count_distinct("loncol", "latcol").alias("grids_count"))


def days_per_user(stays: DataFrame) -> DataFrame:
    """``days_count``: distinct dates on which a stay starts, per user."""
    return stays.groupBy("uid").agg(F.count_distinct(F.to_date("stime")).alias("days_count"))


def active_dates(stays: DataFrame) -> DataFrame:
    """The dates on which each user starts a stay, one row each."""
    return stays.select("uid", F.to_date("stime").alias("date")).distinct()


def is_weekday(date_col) -> "F.Column":
    """Monday to Friday (no holiday calendar)."""
    return F.dayofweek(date_col).between(2, 6)


def weekdays_per_user(dates: DataFrame) -> DataFrame:
    """``showdays_work``: active dates falling Monday to Friday; no row if none."""
    return (dates.filter(is_weekday(F.col("date")))
            .groupBy("uid").agg(F.count("date").alias("showdays_work")))


def eligible_users(cells: DataFrame, days: DataFrame, cfg: StayConfig) -> DataFrame:
    """Users with at least ``min_days`` active days and ``min_cells`` cells."""
    return (days.join(cells, "uid")
            .filter((F.col("days_count") >= cfg.min_days) & (F.col("grids_count") >= cfg.min_cells))
            .select("uid", "days_count", "grids_count"))
