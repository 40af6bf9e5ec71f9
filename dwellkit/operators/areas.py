"""Areas of the grid: where activity concentrates, and blocks coarse enough to publish flows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dwellkit.operators.graphs import connected_components
from dwellkit.sources.storage import durable

#: Half of a cell's neighbours; the other half have it as their neighbour.
_HALF_AROUND = ((0, 1), (1, -1), (1, 0), (1, 1))
_DIGIT_BITS = 10


def cell_id(lon: Column, lat: Column) -> Column:
    """One number for a cell."""
    return F.shiftleft(lon.cast("long"), 32) + lat


def least_busy_seconds(cells: DataFrame, share: float) -> int:
    """Seconds of the least used cell among the most used ones that hold ``share`` of all time.

    ``cells`` has positive ``seconds`` and should be stored.  The number is found digit
    by digit (of 10 bits): each step sums the cells by their next digit, which gives at
    most 1,024 rows however many cells there are.
    """
    total = cells.agg(F.sum("seconds")).first()[0] or 0
    above, prefix = 0, 0
    for shift in range(5 * _DIGIT_BITS, -1, -_DIGIT_BITS):
        digit = F.shiftright("seconds", shift)
        sums = (cells.where(F.shiftright("seconds", shift + _DIGIT_BITS) == prefix)
                .groupBy(digit.alias("digit")).agg(F.sum("seconds").alias("seconds")).orderBy(F.desc("digit")).collect())
        for row in sums:
            prefix = row["digit"]
            if above + row["seconds"] >= share * total:
                break
            above += row["seconds"]
    return prefix


def activity_areas(stays: DataFrame, share: float = 0.5) -> DataFrame:
    """Areas of neighbouring busy cells, each named by its cell with the most stay time.

    A cell is busy if the cells with more stay time together hold less than ``share``
    of all.  Busy cells that touch along a side or at a corner belong together.
    Returns ``loncol, latcol, cells, seconds, users``; a user counts once per area.  On a
    tie the lower ``loncol``, then ``latcol``, names the area.
    """
    cells = durable(stays.groupBy("loncol", "latcol").agg(F.sum("duration").alias("seconds")))
    busy = durable(cells.where(F.col("seconds") >= least_busy_seconds(cells, share))
                   .withColumn("cell", cell_id(F.col("loncol"), F.col("latcol"))))
    around = F.explode(F.array(*[cell_id(F.col("loncol") + x, F.col("latcol") + y) for x, y in _HALF_AROUND]))
    links = busy.select(F.col("cell").alias("a"), around.alias("cell")).join(busy.select("cell"), "cell").select("a", "cell")
    joined = connected_components(links).withColumnRenamed("node", "cell")
    placed = durable(busy.join(joined, "cell", "left").withColumn("area", F.coalesce("component", "cell")).drop("component"))
    main = F.max(F.struct("seconds", (-F.col("loncol")).alias("lon"), (-F.col("latcol")).alias("lat"))).alias("main")
    areas = placed.groupBy("area").agg(main, F.count("*").alias("cells"), F.sum("seconds").alias("seconds"))
    users = (stays.select("uid", "loncol", "latcol").distinct().join(placed.select("loncol", "latcol", "area"), ["loncol", "latcol"])
             .groupBy("area").agg(F.count_distinct("uid").alias("users")))
    return areas.join(users, "area").select((-F.col("main.lon")).alias("loncol"), (-F.col("main.lat")).alias("latcol"), "cells", "seconds", "users")


def anonymous_flows(pairs: DataFrame, least_users: int = 10, sizes: tuple[int, ...] = (1, 2, 4, 8, 16, 32)) -> DataFrame:
    """Flows between primary home and work, in blocks of cells large enough to hide every user.

    Users who share home and work block form a flow.  Flows of at least ``least_users``
    are released at the smallest of ``sizes`` (cells along a block's side) where they have so
    many; the others go on to the next size.  Those left at the end share one row
    without size and blocks.  If they are too few, all flows of the largest released size join
    them, and if there are none, nothing is released.

    Returns ``size``, the blocks' lowest indices and ``users``; every user counts once.
    Users are counted by pair of cells first, so later steps move no single users.
    """
    ends = ["hloncol", "hlatcol", "wloncol", "wlatcol"]
    rows = (pairs.where("htype = 'H_0' AND wtype = 'W_0'").groupBy(*ends).agg(F.count("*").alias("users"))
            .withColumn("size", F.lit(None).cast("int")))
    block = lambda c, size: (F.floor(F.col(c) / size) * size).cast("int")
    for size in sizes:
        together = Window.partitionBy("size", *[block(c, size) for c in ends])
        rows = rows.withColumn("size", F.when(F.col("size").isNull() & (F.sum("users").over(together) >= least_users), size)
                               .otherwise(F.col("size")))
    rows = durable(rows)
    left, largest = rows.agg(F.sum(F.when(F.col("size").isNull(), F.col("users"))), F.max("size")).first()
    if left and left < least_users:
        rows = rows.where(F.lit(largest is not None)).withColumn("size", F.when(F.col("size") < F.lit(largest), F.col("size")))
    return (rows.select("size", *[block(c, F.col("size")).alias(c) for c in ends], "users")
            .groupBy("size", *ends).agg(F.sum("users").alias("users")))
