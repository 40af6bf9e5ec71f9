"""A live count of the users in each cell while sightings stream in.

The state holds one latest slot per user, as coordinate sums to which rows of the same
slot still add up.  Every batch writes the whole state to one of two folders in turn, so a
batch that Spark repeats after a stop starts again from the state before it.  Users who
have been silent for too long leave the state, which keeps it as small as the
number of users now present.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from dwellkit.config import StayConfig
from dwellkit.functions.clock import parse_wall_clock
from dwellkit.operators import positions
from dwellkit.sources.tables import place_table

_STATE = "uid long, slot timestamp_ntz, sum_lon double, n_lon long, sum_lat double, n_lat long"
_COUNTS = "loncol int, latcol int, users long, as_of timestamp_ntz, batch_id long"


def credible_observations(sightings: DataFrame, cfg: StayConfig) -> DataFrame:
    """Sightings of the region with a parsed time no later than their receipt; ``date`` does not matter."""
    timed = sightings.withColumn("stime", parse_wall_clock(F.col("stime")))
    return timed.where(positions.in_region(cfg) & (F.col("stime") <= F.col("recv_time").cast("timestamp_ntz")))


class PopulationStream:
    """Keeps the users per cell current under ``root``.

    A user is in the cell of their latest slot, and absent once that slot starts more
    than ``silence_hours`` before the latest slot of anybody.  Late rows of earlier slots
    never move a user back, so the counts do not depend on how rows are dealt to batches.
    """

    def __init__(self, pois: DataFrame, root: str, cfg: StayConfig | None = None, silence_hours: int = 24):
        self.pois = place_table(pois)
        self.root = root.rstrip("/")
        self.cfg = cfg or StayConfig()
        self.silence = F.make_dt_interval(hours=F.lit(silence_hours))

    def _state_path(self, batch_id: int) -> str:
        return f"{self.root}/state/{batch_id % 2}"

    def _present(self, latest: DataFrame) -> Column:
        """Whether a slot is recent enough, compared with the latest of all users."""
        as_of = latest.agg(F.max("slot")).first()[0]
        return F.col("slot") >= F.lit(as_of).cast("timestamp_ntz") - self.silence

    def process(self, batch: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch (the ``foreachBatch`` function)."""
        spark = batch.sparkSession
        seen = credible_observations(batch, self.cfg)
        places = self.pois.join(seen.select("uid").distinct(), "uid", "left_semi")
        sums = positions.slot_sums(seen, places, self.cfg).drop("located")
        if batch_id:
            before = spark.read.schema(_STATE).parquet(self._state_path(batch_id - 1))
            sums = sums.unionByName(before.where(self._present(before)))
        placed = F.when((F.col("n_lon") > 0) & (F.col("n_lat") > 0), F.col("slot"))
        latest = F.max(placed).over(Window.partitionBy("uid"))
        (positions.combine_sums(sums).withColumn("_latest", latest).where(F.col("slot") == F.col("_latest")).drop("_latest")
         .write.mode("overwrite").parquet(self._state_path(batch_id)))

        state = spark.read.schema(_STATE).parquet(self._state_path(batch_id))
        as_of = state.agg(F.max("slot").alias("as_of"))
        cells = positions.positions_from_sums(state.where(self._present(state)), self.cfg)
        (cells.groupBy("loncol", "latcol").agg(F.count("*").alias("users")).join(F.broadcast(as_of))
         .write.mode("overwrite").parquet(f"{self.root}/population/batch_id={batch_id}"))

    def start(self, stream: DataFrame, checkpoint: str, available_now: bool = True) -> StreamingQuery:
        """Run ``process`` on every micro-batch of ``stream``."""
        writer = stream.writeStream.foreachBatch(self.process).option("checkpointLocation", checkpoint)
        return (writer.trigger(availableNow=True) if available_now else writer).start()

    def current(self, spark: SparkSession) -> DataFrame:
        """``loncol, latcol, users, as_of`` after the latest finished batch."""
        counts = spark.read.schema(_COUNTS).parquet(f"{self.root}/population")
        last = counts.agg(F.max("batch_id")).first()[0]
        return counts.where(F.col("batch_id") == F.lit(last)).drop("batch_id")
