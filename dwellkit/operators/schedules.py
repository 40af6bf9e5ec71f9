"""Schedules of labelled users: when they are at each place and when they move.

``user_index`` numbers labelled users 1..N in ``uid`` order without a
global single-partition window: users are range-partitioned by ``uid``,
numbered inside each partition, and shifted by the sizes of the partitions
before them (one row per partition, so that small table is broadcast).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dwellkit.functions.clock import hour_text, seconds_between
from dwellkit.sources.storage import durable

CELL = ["uid", "loncol", "latcol"]
TAGGED_COLUMNS = ["uid", "stime", "etime", "loncol", "latcol", "activity_tag", "reindex"]
TRIP_COLUMNS = ["uid", "reindex", "stime", "sloncol", "slatcol", "stype",
                "etime", "eloncol", "elatcol", "etype", "duration"]
_ROW_BITS = 33  # monotonically_increasing_id keeps the row number in its low 33 bits


def user_index(places: DataFrame, partitions: int | None = None) -> DataFrame:
    """``uid, reindex``: 1 for the smallest labelled ``uid``, then 2, 3, ... without gaps.

    The range-partitioned, sorted users are checkpointed once so the
    partition sizes and the positions inside partitions come from the same
    stored rows, even if executors are lost.
    """
    spark = places.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    users = (places.select("uid").distinct()
             .repartitionByRange(n, "uid")
             .sortWithinPartitions("uid")
             .select("uid", F.monotonically_increasing_id().alias("_mid")))
    users = durable(users)
    located = users.select(
        "uid",
        F.shiftright("_mid", _ROW_BITS).alias("_part"),
        F.col("_mid").bitwiseAND(F.lit((1 << _ROW_BITS) - 1)).alias("_pos"),
    )
    sizes = located.groupBy("_part").agg((F.max("_pos") + 1).alias("_size"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_offset"))
    return (located.join(F.broadcast(offsets), "_part")
            .select("uid", (F.col("_offset") + F.col("_pos") + 1).cast("int").alias("reindex")))


def tag_stays(stays: DataFrame, places: DataFrame, index: DataFrame,
              keep_duration: bool = False) -> DataFrame:
    """Stays in labelled cells with their tag and user index; others are dropped."""
    cols = TAGGED_COLUMNS + (["duration"] if keep_duration else [])
    return (stays.join(places.select(*CELL, "activity_tag"), CELL)
            .join(index, "uid")
            .select(*cols))


def index_stays(tagged_rows: DataFrame, index: DataFrame) -> DataFrame:
    """Add ``reindex`` to stays that already carry their ``activity_tag``."""
    return tagged_rows.join(index, "uid").select(*TAGGED_COLUMNS, "duration")


def stay_hours(tagged: DataFrame) -> DataFrame:
    """Start and end hour (``'00'``-``'23'``) and tag of each tagged stay."""
    return tagged.select("reindex", hour_text(F.col("stime")).alias("shour"),
                         hour_text(F.col("etime")).alias("ehour"),
                         F.col("activity_tag").alias("type"))


def stay_hour_counts(hours: DataFrame) -> DataFrame:
    """The stay schedule: stays per user index, start hour, end hour and tag."""
    return hours.groupBy("reindex", "shour", "ehour", "type").agg(F.count(F.lit(1)).alias("count"))


def trips(tagged: DataFrame) -> DataFrame:
    """Each tagged stay paired with the same user's next tagged stay.

    ``stime`` is this stay's end and ``etime`` the next stay's start, so
    ``duration`` is 0 unless untagged or short stays lie between.  The last
    stay of a user gives a trip with no destination.  All ``lead`` calls read
    the input columns and share one window.
    """
    nxt = Window.partitionBy("uid").orderBy("stime")
    user = [c for c in ("uid", "reindex") if c in tagged.columns]
    return tagged.select(
        *user,
        F.col("etime").alias("stime"),
        F.col("loncol").alias("sloncol"),
        F.col("latcol").alias("slatcol"),
        F.col("activity_tag").alias("stype"),
        F.lead("stime").over(nxt).alias("etime"),
        F.lead("loncol").over(nxt).alias("eloncol"),
        F.lead("latcol").over(nxt).alias("elatcol"),
        F.lead("activity_tag").over(nxt).alias("etype"),
        seconds_between(F.col("etime"), F.lead("stime").over(nxt)).alias("duration"),
    )


def trip_hours(trip_rows: DataFrame) -> DataFrame:
    """Departure hour (end of the origin stay) of each trip, with both tags."""
    return trip_rows.select("reindex", "stype", "etype", hour_text(F.col("stime")).alias("shour"))


def trip_hour_counts(hours: DataFrame) -> DataFrame:
    """The trip schedule: trips per user index, origin tag, destination tag and hour."""
    return hours.groupBy("reindex", "stype", "etype", "shour").agg(F.count(F.lit(1)).alias("count"))


def hour_pieces(tagged: DataFrame, *columns: str) -> DataFrame:
    """Tagged stays cut at clock hours: ``columns``, the piece's own ``day``, its ``hour`` (0 to 23) and ``seconds``.

    Only wall-clock fields and whole seconds are used, so no time zone matters.
    """
    start = (F.minute("stime") * 60 + F.second("stime")).cast("long")
    last = F.greatest(F.ceil((start + F.col("duration")) / 3600), F.lit(1)).cast("int") - 1
    cut = tagged.select(*columns, F.to_date("stime").alias("_date"), F.hour("stime").alias("_hour"), start.alias("_from"),
                        (start + F.col("duration")).alias("_to"), F.explode(F.sequence(F.lit(0), last)).alias("_k"))
    at = F.col("_hour") + F.col("_k")
    seconds = F.least("_to", (F.col("_k") + 1) * 3600) - F.greatest("_from", F.col("_k") * 3600)
    return cut.select(*columns, F.date_add("_date", F.floor(at / 24).cast("int")).alias("day"), (at % 24).alias("hour"),
                      seconds.cast("long").alias("seconds")).where("seconds > 0")


def typical_day(tagged: DataFrame) -> DataFrame:
    """Where each user mostly is in every clock hour of weekdays and of weekends.

    One row per user, day kind and hour with tagged stay time: the tag with the most
    seconds, that time, and its share of all the user's tagged time then.  On a tie
    home comes before work before other, then the lower number.
    """
    kind = F.when(F.weekday("day") < 5, "weekday").otherwise("weekend").alias("day_kind")
    hour = F.lpad(F.col("hour").cast("string"), 2, "0").alias("hour")
    per_tag = (hour_pieces(tagged, "reindex", "activity_tag").select("reindex", kind, hour, "activity_tag", "seconds")
               .groupBy("reindex", "day_kind", "hour", "activity_tag").agg(F.sum("seconds").alias("seconds")))
    rank = F.array_position(F.array(*map(F.lit, "OWH")), F.substring("activity_tag", 1, 1))
    number = F.substring_index("activity_tag", "_", -1).cast("int")
    most = F.max(F.struct("seconds", rank.alias("rank"), (-number).alias("number"), "activity_tag")).alias("most")
    return (per_tag.groupBy("reindex", "day_kind", "hour").agg(most, F.sum("seconds").alias("total"))
            .select("reindex", "day_kind", "hour", "most.activity_tag", "most.seconds",
                    (F.col("most.seconds") / F.col("total")).alias("share")))


def home_tours(tagged: DataFrame, cell_km: float = 0.5) -> DataFrame:
    """Round trips from one stay at a home to the user's next one, with at least one stop between.

    Returns ``uid``, ``stime`` (the first home stay ends), ``etime`` (the next one starts),
    ``stops``, ``purpose`` (``W`` if any stop is a work place, else ``O``) and ``max_km``, the
    greatest distance of a stop from the first home.  Stops before a user's first home
    stay or after the last belong to no tour.
    """
    order = Window.partitionBy("uid").orderBy("stime")
    home = F.col("activity_tag").startswith("H")
    left = lambda c: F.last(F.when(home, F.col(c)), ignorenulls=True).over(order)
    rows = tagged.select("uid", "stime", home.alias("home"), F.col("activity_tag").startswith("W").alias("work"),
                         F.count_if(home).over(order).alias("tour"), left("etime").alias("left_at"),
                         F.hypot(F.col("loncol") - left("loncol"), F.col("latcol") - left("latcol")).alias("steps"))
    tours = rows.groupBy("uid", "tour").agg(
        F.first("left_at").alias("left_at"), F.min("stime").alias("began"), F.count_if(~F.col("home")).alias("stops"),
        F.when(F.max("work"), "W").otherwise("O").alias("purpose"), (F.max("steps") * cell_km).alias("max_km"))
    back = F.lead("began").over(Window.partitionBy("uid").orderBy("tour"))
    return (tours.withColumn("back", back).where("tour > 0 AND stops > 0 AND back IS NOT NULL")
            .select("uid", F.col("left_at").alias("stime"), F.col("back").alias("etime"), "stops", "purpose", "max_km"))
