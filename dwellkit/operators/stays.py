"""Stay detection: runs of unchanged cell in each user's slot sequence.

All windows are partitioned by ``uid`` and ordered by ``stime``, so one
shuffle on ``uid`` serves the whole chain and the run merge and stay
numbering reuse that partitioning.  A user has at most one row per slot, so
each window partition is bounded by the number of slots in the observed
period (4,464 ten-minute slots in a 31-day month), however many raw
sightings a device produced.

Semantics kept on purpose:

* the user's first slot has no previous cell, so its change flag and run
  number are NULL and it is always a run of its own;
* a slot ends where the user's next observed slot starts, however far away;
  the last slot has no end, so a final one-slot run has no duration.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dwellkit.config import StayConfig
from dwellkit.functions.clock import seconds_between

CELL = ["uid", "loncol", "latcol"]


def user_time() -> Window:
    """A user's rows in time order."""
    return Window.partitionBy("uid").orderBy("stime")


def user_running() -> Window:
    """A user's rows up to and including the current one."""
    return user_time().rowsBetween(Window.unboundedPreceding, Window.currentRow)


def cell_changes(slots: DataFrame) -> DataFrame:
    """``statuschange``: 1 if the cell differs from the previous slot's, else 0; NULL first.

    Cells are compared as two integers.
    """
    changed = ((F.col("loncol") != F.lag("loncol").over(user_time()))
               | (F.col("latcol") != F.lag("latcol").over(user_time())))
    return slots.select("uid", "stime", "loncol", "latcol",
                        changed.cast("int").alias("statuschange"))


def run_ids(changes: DataFrame) -> DataFrame:
    """Add ``etime`` (the next slot's start) and ``statusrank`` (changes so far)."""
    return changes.select(
        "uid", "stime",
        F.lead("stime").over(user_time()).alias("etime"),
        "loncol", "latcol",
        F.sum("statuschange").over(user_running()).alias("statusrank"),
    )


def merge_runs(runs: DataFrame) -> DataFrame:
    """Collapse each run to its first start, last end and slot count (``flag``)."""
    return (runs.groupBy("uid", "loncol", "latcol", "statusrank")
            .agg(F.min("stime").alias("stime"),
                 F.max("etime").alias("etime"),
                 F.count("stime").alias("flag"))
            .select("uid", "stime", "etime", "flag", "loncol", "latcol", "statusrank"))


def extract_stays(merged: DataFrame, cfg: StayConfig) -> DataFrame:
    """Runs lasting at least ``min_stay_seconds``, numbered per user by start.

    A NULL duration fails the test; stays on both sides of a dropped run are
    not merged.
    """
    duration = seconds_between(F.col("stime"), F.col("etime"))
    return (merged.select("uid", "stime", "etime", "loncol", "latcol", duration.alias("duration"))
            .filter(F.col("duration") >= F.lit(cfg.min_stay_seconds))
            .withColumn("rank", F.row_number().over(user_time())))


def detect_stays(slots: DataFrame, cfg: StayConfig) -> DataFrame:
    """Slot positions to stays: ``cell_changes`` -> ``run_ids`` -> ``merge_runs`` -> ``extract_stays``."""
    return extract_stays(merge_runs(run_ids(cell_changes(slots))), cfg)
