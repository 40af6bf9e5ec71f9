"""Slot positions, stays and home-work flows kept current from a sighting stream.

Each micro-batch (``foreachBatch``) is turned into additive coordinate sums
per ``(period, uid, slot)`` and stored in a folder of its own, partitioned by
``period`` and ``bucket``, a hash of ``uid``.  Sums add up, so the positions
over all batches equal those of one batch run, however late rows arrive and
wherever batches split.  A batch that Spark repeats after a stop overwrites its
own folder, so nothing is counted twice.

With ``level`` "stays" or "flows" the batch then recomputes the stays of the
users it carries -- from all their sums, since a late row can split or join
stays already emitted -- and stores them under its batch id.  A user's current
stays are those of the latest batch that carried the user, so a batch's cost
follows its own users and not the stored month.  With "flows" the home-work
flows are rebuilt from the current stays, every ``flows_every`` batches or on
request.

Every ``merge_every`` batches the finished ones are merged: equal slots are added
up and only current stays are kept.  Two folders take turns for the merged rows, and
batch folders are used again after two merges, so what a merge reads stays
untouched until the next merge is complete.  A stop at any point loses nothing, and
storage follows the stored month and not the number of batches.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from dwellkit.config import StayConfig
from dwellkit.operators import positions, stays
from dwellkit.plans.analysis import StayAnalysis
from dwellkit.sources.sinks import replace_periods, with_period
from dwellkit.sources.tables import place_table, typed_observations

LEVELS = ("slots", "stays", "flows")

SUMS_SCHEMA = T.StructType([
    T.StructField("uid", T.LongType()),
    T.StructField("slot", T.TimestampNTZType()),
    T.StructField("sum_lon", T.DoubleType()),
    T.StructField("n_lon", T.LongType()),
    T.StructField("sum_lat", T.DoubleType()),
    T.StructField("n_lat", T.LongType()),
    T.StructField("period", T.StringType()),
    T.StructField("bucket", T.IntegerType()),
])

STAYS_SCHEMA = T.StructType([
    T.StructField("uid", T.LongType()),
    T.StructField("stime", T.TimestampNTZType()),
    T.StructField("etime", T.TimestampNTZType()),
    T.StructField("loncol", T.IntegerType()),
    T.StructField("latcol", T.IntegerType()),
    T.StructField("duration", T.LongType()),
    T.StructField("rank", T.IntegerType()),
    T.StructField("batch_id", T.LongType()),
    T.StructField("period", T.StringType()),
])

FLOWS_SCHEMA = T.StructType([
    T.StructField("count", T.LongType()),
    T.StructField("wloncol", T.IntegerType()),
    T.StructField("wlatcol", T.IntegerType()),
    T.StructField("wtype", T.StringType()),
    T.StructField("hloncol", T.IntegerType()),
    T.StructField("hlatcol", T.IntegerType()),
    T.StructField("htype", T.StringType()),
    T.StructField("period", T.StringType()),
])


def _store(df: DataFrame, schema: T.StructType, target: str, *partition: str) -> None:
    """Replace the folder ``target``; rows of one partition share files as far as their size allows."""
    (df.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])
     .hint("rebalance", *[F.col(c) for c in partition])
     .write.mode("overwrite").partitionBy(*partition).parquet(target))


def _current(stored: DataFrame) -> DataFrame:
    """For each user and period the stays of the latest batch with the user."""
    latest = F.max("batch_id").over(Window.partitionBy("period", "uid"))
    return (stored.withColumn("_latest", latest)
            .filter((F.col("batch_id") == F.col("_latest")) & F.col("stime").isNotNull()).drop("_latest"))


class StayStream:
    """Maintains the sums, stays and flows tables under ``root`` from micro-batches.

    ``pois`` is a static place table; a batch takes the rows of its own users
    from it.  ``buckets`` sets how finely the stored sums are grouped by user,
    so that a small batch reads few of them.  ``flows_every`` is the number of
    batches between two refreshes of the flows, 0 for none but on request.
    ``merge_every`` is the number of batches between two merges; a ``root`` keeps the
    number it began with.  Batches are numbered from 0 without gaps, as Spark does.
    """

    def __init__(self, pois: DataFrame, root: str, cfg: StayConfig | None = None,
                 level: str = "flows", buckets: int = 64,
                 flows_every: int = 1, merge_every: int = 16):
        if merge_every < 1:
            raise ValueError("merge_every must be at least 1")
        if level not in LEVELS:
            raise ValueError(f"level must be one of {LEVELS}")
        self.pois = place_table(pois)
        self.root = root.rstrip("/")
        self.cfg = cfg or StayConfig()
        self.level = level
        self.buckets = buckets
        self.flows_every = flows_every
        self.merge_every = merge_every

    def _batch_path(self, table: str, batch_id: int) -> str:
        return f"{self.root}/{table}/part=batch-{batch_id % (2 * self.merge_every)}"

    def _merged_path(self, table: str, merges: int) -> str:
        return f"{self.root}/{table}/part=merged-{merges % 2}"

    def _stored(self, spark: SparkSession, table: str, last: int) -> DataFrame:
        """All rows of ``table`` up to batch ``last``: the merged ones and those of each batch since."""
        merges = last // self.merge_every
        paths = [self._batch_path(table, b) for b in range(merges * self.merge_every, last + 1)]
        if merges:
            paths.append(self._merged_path(table, merges))
        schema = SUMS_SCHEMA if table == "sums" else STAYS_SCHEMA
        return (spark.read.schema(T.StructType([*schema.fields, T.StructField("part", T.StringType())]))
                .option("basePath", f"{self.root}/{table}").parquet(*paths).drop("part"))

    def _last_batch(self, spark: SparkSession) -> int:
        """The latest batch whose sums and stays are complete."""
        return spark.read.schema("batch_id long").parquet(f"{self.root}/latest").agg(F.max("batch_id")).first()[0]

    @property
    def flows_path(self) -> str:
        return f"{self.root}/flows"

    def _bucket(self) -> "F.Column":
        return F.pmod(F.xxhash64("uid"), F.lit(self.buckets)).cast("int")

    def batch_sums(self, batch: DataFrame) -> DataFrame:
        """Coordinate sums of one batch, per month of the config."""
        obs = typed_observations(batch)
        parts = []
        for month in self.cfg.months:
            mcfg = self.cfg.for_months(month)
            scoped = positions.scope_observations(obs, mcfg)
            places = self.pois.join(scoped.select("uid").distinct(), "uid", "left_semi")
            parts.append(positions.slot_sums(scoped, places, mcfg)
                         .withColumn("period", F.lit(month)))
        return reduce(lambda a, b: a.unionByName(b), parts).withColumn("bucket", self._bucket())

    def process(self, batch: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch (the ``foreachBatch`` function)."""
        spark = batch.sparkSession
        if batch_id and batch_id % self.merge_every == 0:
            self._merge(spark, batch_id)
        _store(self.batch_sums(batch), SUMS_SCHEMA, self._batch_path("sums", batch_id), "period", "bucket")
        if self.level != "slots":
            self._refresh_stays(spark, batch_id)
        # Two folders in turn: one of them names a complete batch at any time.
        (spark.range(1).select(F.lit(batch_id).cast("long").alias("batch_id"))
         .write.mode("overwrite").parquet(f"{self.root}/latest/part={batch_id % 2}"))
        if self.level == "flows" and self.flows_every and (batch_id + 1) % self.flows_every == 0:
            self.refresh_flows(spark)

    def _merge(self, spark: SparkSession, batch_id: int) -> None:
        """Merge everything before ``batch_id``, which begins a new round of batch folders."""
        merges = batch_id // self.merge_every
        sums = (self._stored(spark, "sums", batch_id - 1).groupBy("period", "bucket", "uid", "slot")
                .agg(*[F.sum(c).alias(c) for c in ("sum_lon", "n_lon", "sum_lat", "n_lat")]))
        _store(sums, SUMS_SCHEMA, self._merged_path("sums", merges), "period", "bucket")
        if self.level != "slots":
            _store(_current(self._stored(spark, "stays", batch_id - 1)), STAYS_SCHEMA,
                   self._merged_path("stays", merges), "period")

    def _refresh_stays(self, spark: SparkSession, batch_id: int) -> None:
        """Store the stays of the batch's users, and a row without times for each of them."""
        stored = self._stored(spark, "sums", batch_id)
        carried = spark.read.schema(SUMS_SCHEMA).parquet(self._batch_path("sums", batch_id))
        parts = []
        for month in self.cfg.months:
            mcfg = self.cfg.for_months(month)
            users = carried.filter(F.col("period") == month).select("bucket", "uid").distinct()
            slots = positions.positions_from_sums(positions.combine_sums(
                stored.filter(F.col("period") == month).join(users, ["bucket", "uid"], "left_semi")), mcfg)
            found = stays.detect_stays(slots, mcfg).unionByName(users.select("uid"), allowMissingColumns=True)
            parts.append(found.withColumn("period", F.lit(month)))
        rows = reduce(lambda a, b: a.unionByName(b), parts).withColumn("batch_id", F.lit(batch_id))
        _store(rows, STAYS_SCHEMA, self._batch_path("stays", batch_id), "period")

    def refresh_flows(self, spark: SparkSession) -> None:
        """Rebuild the home-work flows of every month from the current stays."""
        parts = []
        for month in self.cfg.months:
            current = self.stays(spark, month)
            flows = StayAnalysis.from_stage("stays", current, self.cfg.for_months(month)).home_work_flows
            parts.append(with_period(flows, month))
        replace_periods(reduce(lambda a, b: a.unionByName(b), parts), self.flows_path, self.cfg.months)

    def start(self, stream: DataFrame, checkpoint: str, available_now: bool = True) -> StreamingQuery:
        """Run ``process`` on every micro-batch of ``stream``."""
        w = (stream.writeStream.foreachBatch(self.process)
             .option("checkpointLocation", checkpoint))
        if available_now:
            w = w.trigger(availableNow=True)
        return w.start()

    # -- current results ---------------------------------------------------------
    def slot_positions(self, spark: SparkSession, month: str | None = None) -> DataFrame:
        month = month or self.cfg.months[0]
        sums = self._stored(spark, "sums", self._last_batch(spark)).filter(F.col("period") == month)
        return positions.positions_from_sums(positions.combine_sums(sums), self.cfg.for_months(month))

    def stays(self, spark: SparkSession, month: str | None = None) -> DataFrame:
        stored = self._stored(spark, "stays", self._last_batch(spark))
        return (_current(stored.filter(F.col("period") == (month or self.cfg.months[0])))
                .select("uid", "stime", "etime", "loncol", "latcol", "duration", "rank"))

    def flows(self, spark: SparkSession) -> DataFrame:
        return spark.read.schema(FLOWS_SCHEMA).parquet(self.flows_path)
