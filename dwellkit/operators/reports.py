"""Summaries built on the analysis: populations, matrices and data-quality views.

All are single aggregations with partial (map-side) aggregation before the
shuffle; the distinct counts are exact unless the name says approximate.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dwellkit.functions.clock import hour_text, parse_wall_clock

_DAY_MICROS = 86_400_000_000


def _kind(tag) -> "F.Column":
    """Place kind of a tag: its first letter ('H', 'W' or 'O')."""
    return F.substring(tag, 1, 1)


def home_population_by_cell(homes: DataFrame) -> DataFrame:
    """Residents per cell: users whose primary home (``H_0``) is that cell."""
    return (homes.filter(F.col("activity_tag") == "H_0")
            .groupBy("loncol", "latcol").agg(F.count("uid").alias("residents")))


def work_population_by_cell(works: DataFrame) -> DataFrame:
    """Workers per cell: users whose primary work place (``W_0``) is that cell."""
    return (works.filter(F.col("activity_tag") == "W_0")
            .groupBy("loncol", "latcol").agg(F.count("uid").alias("workers")))


def place_counts_per_user(places: DataFrame) -> DataFrame:
    """Homes, works and others of each labelled user."""
    def count_prefix(prefix: str):
        return F.count(F.when(F.col("activity_tag").startswith(prefix), F.lit(1)))

    return places.groupBy("uid").agg(count_prefix("H_").alias("homes"),
                                     count_prefix("W_").alias("works"),
                                     count_prefix("O_").alias("others"))


def trip_matrix_by_hour(trip_rows: DataFrame) -> DataFrame:
    """Trips of all users by origin kind, destination kind (NULL: last trip) and hour."""
    return (trip_rows
            .select(_kind(F.col("stype")).alias("from_kind"),
                    _kind(F.col("etype")).alias("to_kind"),
                    hour_text(F.col("stime")).alias("shour"))
            .groupBy("from_kind", "to_kind", "shour").agg(F.count(F.lit(1)).alias("trips")))


def stay_time_by_kind(tagged: DataFrame) -> DataFrame:
    """Tagged stays, their total seconds and distinct users per place kind.

    ``tagged`` needs ``uid``, ``activity_tag`` and ``duration``.
    """
    return (tagged.withColumn("kind", _kind(F.col("activity_tag")))
            .groupBy("kind")
            .agg(F.count(F.lit(1)).alias("stays"),
                 F.sum("duration").cast("long").alias("seconds"),
                 F.count_distinct("uid").alias("users")))


def daily_active_users(scoped: DataFrame) -> DataFrame:
    """Distinct users and rows per stored ``date`` string of the scoped observations."""
    return (scoped.groupBy("date")
            .agg(F.count_distinct("uid").alias("users"), F.count(F.lit(1)).alias("sightings")))


def sightings_by_region(sightings: DataFrame, cities: DataFrame) -> DataFrame:
    """Rows and distinct users per known region, matched exactly on city and province.

    The sightings are aggregated before any join: the counts combine
    map-side and the distinct users are spread over the ``uid`` hash, so a
    region holding a large share of the rows never lands in one task.  Only
    the per-code results meet the region list; codes not in it (unknown or
    messy) drop out there, and regions without rows get zeros.
    """
    counts = (sightings.groupBy("city", "province")
              .agg(F.count(F.lit(1)).alias("sightings"), F.count_distinct("uid").alias("users")))
    return (cities.select("city", "province", "city_name")
            .join(counts, ["city", "province"], "left")
            .select("city", "province", "city_name",
                    F.coalesce(F.col("sightings"), F.lit(0)).cast("long").alias("sightings"),
                    F.coalesce(F.col("users"), F.lit(0)).cast("long").alias("users")))


def arrival_delay_profile(sightings: DataFrame) -> DataFrame:
    """Rows and users by whole days (rounded down) from observation to receipt.

    Rows whose observation text is not a real wall-clock time are left out;
    a receipt before the observation gives a negative delay.
    """
    stime = parse_wall_clock(F.col("stime"))
    micros = F.timestamp_diff("MICROSECOND", stime, F.col("recv_time"))
    return (sightings.select("uid", F.floor(micros / F.lit(float(_DAY_MICROS))).alias("delay_days"))
            .filter(F.col("delay_days").isNotNull())
            .groupBy("delay_days")
            .agg(F.count(F.lit(1)).alias("sightings"), F.count_distinct("uid").alias("users")))


def approx_users_per_cell(stays: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Estimated distinct users with a stay per cell, from an HLL sketch per cell.

    Every cell with a stay is present; only the user count is estimated.
    The sketches (``2 ** lg_config_k`` buckets, about 0.8 % relative error at
    14) merge map-side, so no user list is ever gathered per cell; small
    cells are held as exact hash lists inside the sketch and count exactly.
    """
    return (stays.groupBy("loncol", "latcol")
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg("uid", lg_config_k))
                 .cast("double").alias("users_est")))


def approx_stay_duration_quantiles(tagged: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of stay duration per place kind.

    Each value is an actual duration whose rank is within ``n / accuracy``
    of the exact one.  ``tagged`` needs ``activity_tag`` and ``duration``.
    """
    q = F.percentile_approx("duration", [0.5, 0.9], accuracy)
    return (tagged.withColumn("kind", _kind(F.col("activity_tag")))
            .groupBy("kind").agg(q.alias("_q"))
            .select("kind", F.col("_q")[0].cast("long").alias("p50"),
                    F.col("_q")[1].cast("long").alias("p90")))


def od_cells_by_hour(trip_rows: DataFrame) -> DataFrame:
    """Trips between tagged cells by departure hour, with the users making them.

    A trip is a tagged stay followed by the same user's next tagged stay; the
    last stay of a user (no next stay) is not a trip here.  The count of
    distinct users is exact: Spark first groups by the keys and ``uid``, so a
    busy cell pair is spread over the ``uid`` hash before the final count.
    """
    return (trip_rows.filter(F.col("etype").isNotNull())
            .select("uid", "sloncol", "slatcol", "eloncol", "elatcol",
                    hour_text(F.col("stime")).alias("shour"))
            .groupBy("sloncol", "slatcol", "eloncol", "elatcol", "shour")
            .agg(F.count(F.lit(1)).alias("trips"), F.count_distinct("uid").alias("users")))


# Lower bounds, in seconds, of the stay duration bands: 1, 2, 4 and 8 hours.
# The first band holds everything shorter than one hour (30-60 minutes under
# the default stay rule); the last band is open.
DURATION_BAND_SECONDS = (3600, 7200, 14400, 28800)


def _band_label(low: int, high: int | None) -> str:
    if low == 0:
        return f"<{high // 3600}h"
    if high is None:
        return f">={low // 3600}h"
    return f"{low // 3600}h-{high // 3600}h"


def duration_band(duration, bounds=DURATION_BAND_SECONDS) -> tuple["F.Column", "F.Column"]:
    """``(label, start_seconds)`` of the band holding ``duration`` seconds."""
    lows = (0, *bounds)
    highs = (*bounds, None)
    label = start = None
    for low, high in zip(lows, highs):
        hit = duration < F.lit(high) if high is not None else F.lit(True)
        lab, st = F.lit(_band_label(low, high)), F.lit(low).cast("long")
        label = F.when(hit, lab) if label is None else label.when(hit, lab)
        start = F.when(hit, st) if start is None else start.when(hit, st)
    return label, start


def stay_duration_histogram(tagged: DataFrame, bounds=DURATION_BAND_SECONDS) -> DataFrame:
    """Tagged stays, their total seconds and users by place kind and duration band.

    ``tagged`` needs ``uid``, ``activity_tag`` and ``duration``.  Every stay
    falls in exactly one band, so the stays per kind add up to the kind's
    total in ``stay_time_by_tag_type``.
    """
    label, start = duration_band(F.col("duration"), bounds)
    return (tagged.select("uid", "duration", _kind(F.col("activity_tag")).alias("kind"),
                          label.alias("band"), start.alias("band_start_seconds"))
            .groupBy("kind", "band", "band_start_seconds")
            .agg(F.count(F.lit(1)).alias("stays"),
                 F.sum("duration").cast("long").alias("seconds"),
                 F.count_distinct("uid").alias("users")))


# Mean Earth radius in km, used to turn the grid's degree steps into a cell size.
EARTH_RADIUS_KM = 6371.0


def cell_size_km(dlat: float) -> float:
    """North-south side of a grid cell in km (the east-west side matches it at
    the latitude the grid was designed for)."""
    return EARTH_RADIUS_KM * math.pi / 180.0 * dlat


def home_work_distance(pairs: DataFrame, dlat: float) -> DataFrame:
    """Each home-work pair with the straight-line distance between the two cells.

    ``cell_steps`` is the distance in grid steps between the cell indexes
    and ``distance_km`` the same in km (``cell_steps`` times the cell size),
    the commuting length a pair stands for.  A projection of the pairs: no
    shuffle of its own.
    """
    dx = (F.col("wloncol") - F.col("hloncol")).cast("double")
    dy = (F.col("wlatcol") - F.col("hlatcol")).cast("double")
    steps = F.sqrt(dx * dx + dy * dy)
    return pairs.select("uid", "htype", "wtype", "hloncol", "hlatcol", "wloncol", "wlatcol",
                        steps.alias("cell_steps"),
                        (steps * F.lit(cell_size_km(dlat))).alias("distance_km"))


def quarantine_reasons(quarantine: DataFrame) -> DataFrame:
    """Quarantined sightings and their users by failed check and stored ``date``.

    ``quarantine`` is the quarantine of ``validate_sightings``; a row that
    failed several checks counts once under each of them.  The ``date`` is
    the text as delivered (it may be NULL or malformed).
    """
    return (quarantine
            .select("uid", "date", F.explode(F.split(F.col("reason"), ";")).alias("reason"))
            .groupBy("reason", "date")
            .agg(F.count(F.lit(1)).alias("sightings"), F.count_distinct("uid").alias("users")))


def user_coverage_profile(labelled_stays: DataFrame) -> DataFrame:
    """Every user with a stay: stays, active days, weekdays, cells and the labelling decision.

    ``labelled_stays`` is the output of ``places.label_stays``, which already
    carries each user's coverage on every stay row; grouping by ``uid`` reuses
    its ``uid`` partitioning, so this adds no shuffle.
    """
    return (labelled_stays.groupBy("uid")
            .agg(F.count(F.lit(1)).alias("stays"),
                 F.max("days_count").alias("days_count"),
                 F.max("showdays_work").alias("showdays_work"),
                 F.max("grids_count").alias("grids_count"),
                 F.bool_and("eligible").alias("eligible")))


# Lower bounds, in km, of the commuting length bands: 1, 3, 5, 10 and 20 km.
COMMUTE_BAND_KM = (1.0, 3.0, 5.0, 10.0, 20.0)


def _km_label(low: float, high: float | None) -> str:
    if low == 0:
        return f"<{high:g}km"
    if high is None:
        return f">={low:g}km"
    return f"{low:g}-{high:g}km"


def commute_length_by_home_cell(distances: DataFrame, bounds=COMMUTE_BAND_KM) -> DataFrame:
    """Users per primary home cell by the length band of their primary commute.

    ``distances`` is the output of ``home_work_distance``; only each user's
    primary home (``H_0``) and primary work place (``W_0``) are paired, so
    every user counts once.  The counts aggregate map-side before their
    shuffle on the home cell and band.
    """
    lows = (0.0, *bounds)
    highs = (*bounds, None)
    km = F.col("distance_km")
    label = start = None
    for low, high in zip(lows, highs):
        hit = km < F.lit(high) if high is not None else F.lit(True)
        lab, st = F.lit(_km_label(low, high)), F.lit(low)
        label = F.when(hit, lab) if label is None else label.when(hit, lab)
        start = F.when(hit, st) if start is None else start.when(hit, st)
    return (distances.filter((F.col("htype") == "H_0") & (F.col("wtype") == "W_0"))
            .select("uid", "hloncol", "hlatcol", label.alias("band"), start.alias("band_start_km"))
            .groupBy("hloncol", "hlatcol", "band", "band_start_km")
            .agg(F.count("uid").alias("users")))


def stay_time_by_hour(tagged: DataFrame) -> DataFrame:
    """Tagged stay seconds and users per place kind in each hour of the day.

    Each stay is cut at the clock hours it spans, and every piece counts
    towards its hour of day (``'00'`` to ``'23'``), so a night at home adds
    to the evening, night and morning hours.  Only whole-second wall-clock
    arithmetic on the start's fields is used (no time zone).  A stay yields
    one row per clock hour it touches, at most the hours of the period.
    ``tagged`` needs ``uid``, ``stime``, ``activity_tag`` and ``duration``.
    """
    start = (F.minute("stime") * 60 + F.second("stime")).cast("long")
    end = start + F.col("duration")
    pieces = F.greatest(F.ceil(end / F.lit(3600)), F.lit(1)).cast("long")
    exploded = tagged.select(
        "uid", _kind(F.col("activity_tag")).alias("kind"), F.hour("stime").alias("_h"),
        start.alias("_s"), end.alias("_e"),
        F.explode(F.sequence(F.lit(0).cast("long"), pieces - 1)).alias("_k"))
    k = F.col("_k")
    overlap = (F.least(F.col("_e"), (k + 1) * 3600) - F.greatest(F.col("_s"), k * 3600))
    return (exploded
            .select("uid", "kind",
                    F.lpad(((F.col("_h") + k) % 24).cast("string"), 2, "0").alias("hour"),
                    overlap.alias("_seconds"))
            .filter(F.col("_seconds") > 0)
            .groupBy("kind", "hour")
            .agg(F.sum("_seconds").cast("long").alias("seconds"),
                 F.count_distinct("uid").alias("users")))


def trips_by_kind_and_distance(trip_rows: DataFrame, cell_km: float = 0.5) -> DataFrame:
    """Trips by origin kind, destination kind and distance in whole km, rounded up.

    A user's last trip has no destination: its kind and distance are NULL.
    """
    steps = F.sqrt(F.pow(F.col("eloncol") - F.col("sloncol"), 2) + F.pow(F.col("elatcol") - F.col("slatcol"), 2))
    return (trip_rows.select(_kind(F.col("stype")).alias("from_kind"), _kind(F.col("etype")).alias("to_kind"),
                             F.ceil(cell_km * steps).cast("int").alias("distance_km"))
            .groupBy("from_kind", "to_kind", "distance_km").agg(F.count(F.lit(1)).alias("trips")))


def night_population_by_cell(stays: DataFrame, hour: int = 3) -> DataFrame:
    """Users per cell and night: those whose stay covers ``hour`` o'clock of that date."""
    at = F.make_dt_interval(hours=F.lit(hour))
    nights = F.sequence(F.to_date("stime"), F.to_date("etime"))
    return (stays.select("uid", "stime", "etime", "loncol", "latcol", F.explode(nights).alias("night"))
            .where((F.col("night").cast("timestamp_ntz") + at >= F.col("stime"))
                   & (F.col("night").cast("timestamp_ntz") + at < F.col("etime")))
            .groupBy("night", "loncol", "latcol").agg(F.count_distinct("uid").alias("users")))


def mobility_range_per_user(stays: DataFrame, cell_km: float = 0.5) -> DataFrame:
    """Radius of gyration in km and entropy of the cells in which each user stays.

    Both weight by stay time.  Cells are summed first, so splitting a stay changes
    neither; one cell gives 0 for both.
    """
    cells = stays.groupBy("uid", "loncol", "latcol").agg(F.sum("duration").cast("double").alias("w"))
    user = Window.partitionBy("uid")
    share = F.col("w") / F.sum("w").over(user)
    x, y = F.col("loncol") * cell_km, F.col("latcol") * cell_km
    centred = cells.select("uid", share.alias("p"), (x - F.sum(x * F.col("w")).over(user) / F.sum("w").over(user)).alias("dx"),
                           (y - F.sum(y * F.col("w")).over(user) / F.sum("w").over(user)).alias("dy"),
                           F.count("*").over(user).alias("cells"))
    one = F.max("cells") == 1
    return centred.groupBy("uid").agg(
        F.when(one, 0.0).otherwise(F.sqrt(F.sum(F.col("p") * (F.col("dx") ** 2 + F.col("dy") ** 2)))).alias("radius_km"),
        F.when(one, 0.0).otherwise(-F.sum(F.col("p") * F.ln("p"))).alias("entropy"))
