"""Scope, locate and discretise observations.

``scope_observations`` keeps one region and months (pushed into the Parquet
scan), ``locate_observations`` attaches the user's place coordinates, and
``slot_positions`` reduces them to one grid cell per user and ten-minute
slot -- the mean position is gridded, so a slot split between two places may
land in a cell the user never visited.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dwellkit.config import StayConfig
from dwellkit.functions.clock import floor_to_slot
from dwellkit.functions.grid import cell_index, lat_cell, lon_cell, valid_lat, valid_lon

LON = "weighted_centroid_lon"
LAT = "weighted_centroid_lat"
TASK_ROWS = 500_000  # rows that one task of the analysis takes


def in_region(cfg: StayConfig) -> Column:
    """Exact match of ``province`` and ``city`` (NULL never matches)."""
    return (F.col("province") == F.lit(cfg.province)) & (F.col("city") == F.lit(cfg.city))


def in_months(cfg: StayConfig) -> Column:
    """First six characters of ``date`` are one of the months (prefix test, pushed to Parquet)."""
    return reduce(lambda a, b: a | b, [F.col("date").startswith(m) for m in cfg.months])


def scope_observations(observations: DataFrame, cfg: StayConfig) -> DataFrame:
    """Observations of the config's region and months with a parsed time.

    The month comes from ``date``, never from ``stime``; a NULL date, city,
    province or time drops the row; repeated rows are all kept.
    """
    return observations.filter(in_region(cfg) & in_months(cfg) & F.col("stime").isNotNull())


def region_places(pois: DataFrame, cfg: StayConfig) -> DataFrame:
    """Place rows of the region, narrowed to the join key and coordinates."""
    return pois.filter(in_region(cfg)).select("uid", "poi_id", LON, LAT)


def locate_observations(scoped: DataFrame, pois: DataFrame, cfg: StayConfig) -> DataFrame:
    """Pair each scoped observation with its user's in-region place rows.

    Inner equi-join on ``(uid, poi_id)``: repeated place rows repeat the
    observation, and observations without a place (or with a NULL
    ``poi_id``) vanish.  Coordinates are copied as stored.  The join strategy
    is left to Spark: the place side is broadcast only while its estimated
    size is under the broadcast threshold, otherwise both sides are shuffled
    on the key (and adaptive execution splits a hot key).
    """
    return (scoped.select("uid", "stime", "poi_id")
            .join(region_places(pois, cfg), ["uid", "poi_id"], "inner")
            .select("uid", "stime", LON, LAT))


def with_time_slot(located: DataFrame, cfg: StayConfig) -> DataFrame:
    """Add ``slot``: ``stime`` floored to the slot length."""
    return located.withColumn("slot", floor_to_slot(F.col("stime"), cfg.slot_minutes))


def with_grid_cell(places: DataFrame, cfg: StayConfig) -> DataFrame:
    """Add ``loncol`` and ``latcol`` of each place coordinate (NULL for an invalid axis)."""
    return (places
            .withColumn("loncol", lon_cell(F.col(LON), cfg.lon0, cfg.dlon))
            .withColumn("latcol", lat_cell(F.col(LAT), cfg.lat0, cfg.dlat)))


def _grid_means(df: DataFrame, mean_lon: Column, mean_lat: Column, cfg: StayConfig) -> DataFrame:
    return (df.filter(mean_lon.isNotNull() & mean_lat.isNotNull())
            .select("uid", F.col("slot").alias("stime"),
                    cell_index(mean_lon, cfg.lon0, cfg.dlon).alias("loncol"),
                    cell_index(mean_lat, cfg.lat0, cfg.dlat).alias("latcol")))


def slot_positions(located: DataFrame, cfg: StayConfig) -> DataFrame:
    """One cell per user and slot, from the mean of the slot's coordinates.

    Each axis averages its own valid values (non-null, finite, in range),
    repeats weighting the mean; a slot with no valid value on an axis gives
    no row.  The grouping runs a partial aggregate before its shuffle.
    """
    slotted = with_time_slot(located, cfg)
    means = (slotted.groupBy("uid", "slot")
             .agg(F.avg(F.when(valid_lon(F.col(LON)), F.col(LON))).alias("_lon"),
                  F.avg(F.when(valid_lat(F.col(LAT)), F.col(LAT))).alias("_lat")))
    return _grid_means(means, F.col("_lon"), F.col("_lat"), cfg)


def user_partitions(rows: int, cores: int) -> int:
    """Number of tasks over which ``rows`` observations and places are dealt by user.

    A task sorts its rows several times, once for each order of the windows, so its
    memory follows its rows.  Larger tables get more tasks, not larger ones; small
    tables still use all cores.
    """
    return max(2, rows // TASK_ROWS + 1, min(cores, 10 * rows // TASK_ROWS + 1))


def slot_sums(scoped: DataFrame, pois: DataFrame, cfg: StayConfig, partitions: int | None = None) -> DataFrame:
    """Additive coordinate sums per user and slot: ``uid, slot, sum_lon, n_lon, sum_lat, n_lat, located``.

    ``located`` is the number of rows that ``locate_observations`` has for the slot.

    Observations are first counted per ``(uid, poi_id, slot)`` -- a map-side
    combined aggregate -- so a hot device reaches the next step with at most
    one row per place and slot.  The counts and the place rows are then
    shuffled together once, by ``uid`` alone: a window over ``(uid, poi_id)``
    attaches each place's coordinate totals to its counts (the inner join of
    the two, repeated place rows included), and the sums per ``(uid, slot)``
    and every later window partitioned by ``uid`` reuse that partitioning.
    However large the place table grows, no broadcast is needed and no
    further shuffle of the counts follows.  Sums of disjoint sets of
    observations add up, which is what lets a stream keep positions exact as
    late rows arrive.

    ``partitions`` is the number of tasks from that shuffle on (see
    ``user_partitions``).  By default Spark chooses it by the compressed size of
    the rows, which suits small batches.
    """
    counts = (scoped.where("poi_id IS NOT NULL")  # a window would pair NULLs, a join does not
              .select("uid", "poi_id",
                            floor_to_slot(F.col("stime"), cfg.slot_minutes).alias("slot"))
              .groupBy("uid", "poi_id", "slot").agg(F.count(F.lit(1)).alias("_n")))
    places = (region_places(pois, cfg).where("poi_id IS NOT NULL")
              .select("uid", "poi_id",
                      F.lit(None).cast("timestamp_ntz").alias("slot"),
                      F.lit(None).cast("long").alias("_n"),
                      F.when(valid_lon(F.col(LON)), F.col(LON)).alias("_x"),
                      F.when(valid_lat(F.col(LAT)), F.col(LAT)).alias("_y")))
    rows = (counts.select("uid", "poi_id", "slot", "_n",
                          F.lit(None).cast("double").alias("_x"),
                          F.lit(None).cast("double").alias("_y"))
            .unionByName(places)
            .repartition(*([partitions] if partitions else []), "uid"))
    place = Window.partitionBy("uid", "poi_id")
    is_place = F.col("_n").isNull()
    matched = (rows
               .select("uid", "slot", "_n",
                       F.sum("_x").over(place).alias("_sx"), F.count("_x").over(place).alias("_cx"),
                       F.sum("_y").over(place).alias("_sy"), F.count("_y").over(place).alias("_cy"),
                       F.count(F.when(is_place, F.lit(1))).over(place).alias("_places"))
               .filter(~is_place & (F.col("_places") > 0)))
    n = F.col("_n")
    return (matched.groupBy("uid", "slot")
            .agg(F.sum(F.col("_sx") * n).alias("sum_lon"),
                 F.sum(F.when(F.col("_cx") > 0, F.col("_cx") * n)).alias("n_lon"),
                 F.sum(F.col("_sy") * n).alias("sum_lat"),
                 F.sum(F.when(F.col("_cy") > 0, F.col("_cy") * n)).alias("n_lat"),
                 F.sum(F.col("_places") * n).alias("located")))


def combine_sums(sums: DataFrame) -> DataFrame:
    """Add up coordinate sums of the same user and slot (from several batches)."""
    return (sums.groupBy("uid", "slot")
            .agg(*[F.sum(c).alias(c) for c in ("sum_lon", "n_lon", "sum_lat", "n_lat")]))


def positions_from_sums(sums: DataFrame, cfg: StayConfig) -> DataFrame:
    """Slot positions from coordinate sums: the cell of the mean on each axis.

    Same cells as ``slot_positions(locate_observations(...))``; the means
    differ from a row-by-row average only by floating-point rounding.
    """
    return _grid_means(sums, F.col("sum_lon") / F.col("n_lon"),
                       F.col("sum_lat") / F.col("n_lat"), cfg)
