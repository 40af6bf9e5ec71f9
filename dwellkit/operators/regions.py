"""Commuting regions: groups of cells within which most people both live and work."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dwellkit.operators.areas import cell_id
from dwellkit.operators.graphs import connected_components
from dwellkit.sources.storage import stored


def _best_moves(units: DataFrame, links: DataFrame, users: int, turn: int) -> DataFrame:
    """Moves of units to other regions that together raise the modularity.

    ``units`` has ``unit, region, ends`` (homes and workplaces in it), ``links`` the
    ``users`` between ``unit`` and ``other``, in both directions.  Returns ``unit, target``.

    Every unit proposes its best move.  In one turn a region either only gives or only
    takes units, as its best proposal says, and each proposal must still pay after
    all better ones of both its regions.  So the sum of all moves made is a gain, the
    best of all is always made, and many units can join one centre at once.  Gains
    are whole numbers: 2 * users**2 times the change.
    """
    totals = units.groupBy("region").agg(F.sum("ends").alias("total"))
    near = (links.join(units.select(F.col("unit").alias("other"), "region"), "other")
            .groupBy("unit", "region").agg(F.sum("users").alias("linked")))
    own = (units.join(totals, "region").join(near, ["unit", "region"], "left")
           .select("unit", F.col("region").alias("source"), "ends", (F.col("total") - F.col("ends")).alias("rest"),
                   F.coalesce("linked", F.lit(0)).alias("kept")))
    options = near.join(totals, "region").select("unit", F.col("region").alias("target"), "linked", "total").union(
        own.select("unit", F.xxhash64("unit", F.lit(turn)), F.lit(0), F.lit(0)))  # a region of its own
    gain = 2 * users * (F.col("linked") - F.col("kept")) - F.col("ends") * (F.col("total") - F.col("rest"))
    best = (options.join(own, "unit").where("target <> source").withColumn("gain", gain).where("gain > 0")
            .groupBy("unit", "source", "ends").agg(F.max(F.struct("gain", "target")).alias("best"))
            .select("unit", "source", "ends", "best.*"))
    proposals = stored(best)
    rank = F.struct("gain", "unit")
    roles = (proposals.select(F.col("source").alias("region"), rank.alias("rank"), F.lit(True).alias("gives"))
             .union(proposals.select("target", rank, F.lit(False)))
             .groupBy("region").agg(F.max(F.struct("rank", "gives"))["gives"].alias("gives")))
    agreed = (proposals.join(roles.where("gives").select(F.col("region").alias("source")), "source")
              .join(roles.where("NOT gives").select(F.col("region").alias("target")), "target"))

    def before(region: str):
        order = Window.partitionBy(region).orderBy(F.desc("gain"), F.desc("unit"))
        return F.coalesce(F.sum("ends").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))

    return (agreed.withColumn("leave", before("source")).withColumn("enter", before("target"))
            .where(F.col("gain") > F.col("ends") * (F.col("leave") + F.col("enter"))).select("unit", "target"))


def _settled(cells: DataFrame, links: DataFrame, users: int, whole: bool, turn: int) -> tuple[DataFrame, int]:
    """Move single cells, or join ``whole`` regions, until no such change raises the modularity."""
    while True:
        units, between, key = cells, links, "unit"
        if whole:
            region = cells.select("unit", "region")
            units = cells.groupBy("region").agg(F.sum("ends").alias("ends")).select(F.col("region").alias("unit"), "region", "ends")
            between = (links.join(region, "unit").join(region.toDF("other", "to"), "other").where("region <> to")
                       .groupBy(F.col("region").alias("unit"), F.col("to").alias("other")).agg(F.sum("users").alias("users")))
            key = "region"
        moves = stored(_best_moves(units, between, users, turn).withColumnRenamed("unit", "moved"))
        if moves.isEmpty():
            return cells, turn
        turn += 1
        cells = stored(cells.join(moves, F.col(key) == F.col("moved"), "left")
                        .select("unit", F.coalesce("target", "region").alias("region"), "ends"))


def _connected(cells: DataFrame, links: DataFrame) -> DataFrame:
    """Split regions whose cells are not all linked inside; this never lowers the modularity."""
    region = cells.select("unit", "region")
    inside = links.join(region, "unit").join(region.toDF("other", "to"), "other").where("region = to").select("unit", "other")
    parts = connected_components(inside).toDF("unit", "part")
    return stored(cells.join(parts, "unit", "left").select("unit", F.coalesce("part", "unit").alias("region"), "ends"))


def commuting_regions(pairs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Group cells by the commuters between their primary homes and work places.

    Each user links home cell and work cell.  Regions maximise the modularity as far
    as single changes can: no cell that moves to another or a new region, and no two
    regions that join, would raise it.  All cells of a region are linked within it.
    The same pairs always give the same regions.

    Returns the cells (``loncol, latcol, region``; region 1 has the most cells) and the
    regions (``region, cells, residents, share_working_inside``, NULL without residents).
    Users are counted by pair of cells first, so later steps grow with the area, not
    with the users.  Without pairs both are empty.
    """
    home, work = ((F.col(f"{k}loncol"), F.col(f"{k}latcol")) for k in "hw")
    flows = stored(pairs.where("htype = 'H_0' AND wtype = 'W_0'")
                    .groupBy(cell_id(*home).alias("home"), cell_id(*work).alias("work"), "hloncol", "hlatcol", "wloncol", "wlatcol")
                    .agg(F.count("*").alias("users")))
    ends = (flows.select(F.col("home").alias("unit"), F.col("hloncol").alias("loncol"), F.col("hlatcol").alias("latcol"), "users")
            .union(flows.select("work", "wloncol", "wlatcol", "users")))
    places = stored(ends.groupBy("unit", "loncol", "latcol").agg(F.sum("users").alias("ends")))
    apart = flows.where("home <> work")
    links = stored(apart.select(F.col("home").alias("unit"), F.col("work").alias("other"), "users")
                    .union(apart.select("work", "home", "users"))
                    .groupBy("unit", "other").agg(F.sum("users").alias("users")))
    users = flows.agg(F.sum("users")).first()[0] or 0

    cells, turn = places.select("unit", F.col("unit").alias("region"), "ends"), 0
    while True:
        cells, turn = _settled(cells, links, users, True, turn)
        joined = turn
        cells, turn = _settled(cells, links, users, False, turn)
        if turn == joined:
            break
        cells = _connected(cells, links)

    sizes = cells.groupBy("region").agg(F.count("*").alias("cells"), F.min("unit").alias("first"))
    numbers = stored(sizes.select("region", "cells", F.row_number().over(Window.orderBy(F.desc("cells"), "first")).alias("number")))
    numbered = stored(places.join(cells.select("unit", "region"), "unit").join(numbers, "region")
                       .select("unit", "loncol", "latcol", F.col("number").alias("region")))
    of = numbered.select("unit", "region")
    inside = F.sum(F.when(F.col("region") == F.col("to"), F.col("users")).otherwise(0))
    residents = (flows.join(of.toDF("home", "region"), "home").join(of.toDF("work", "to"), "work").groupBy("region")
                 .agg(F.sum("users").alias("residents"), (inside / F.sum("users")).alias("share_working_inside")))
    described = (numbers.select(F.col("number").alias("region"), "cells").join(residents, "region", "left")
                 .select("region", "cells", F.coalesce("residents", F.lit(0)).alias("residents"), "share_working_inside"))
    return numbered.select("loncol", "latcol", "region"), described
