"""Monthly product jobs: compute, store per period, read back.

Each month is analysed on its own (months never pool under one day
threshold) and stored as one ``period`` partition of its product table.
Writes replace exactly the periods they carry, so a rerun, or a restart
after a stop, leaves every period complete once.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dwellkit.config import StayConfig
from dwellkit.operators.schedules import typical_day
from dwellkit.plans.analysis import StayAnalysis
from dwellkit.sources.sinks import read_result, replace_periods, result_schema, with_period

# The four products of a monthly run, by name.
PRODUCTS: dict[str, Callable[[StayAnalysis], DataFrame]] = {
    "home_work_flows": lambda a: a.home_work_flows,
    "home_work_other_flows": lambda a: a.home_work_other_flows,
    "stay_hour_counts": lambda a: a.stay_hour_counts,
    "trip_hour_counts": lambda a: a.trip_hour_counts,
}

# Products that are computed and stored by themselves.
SEPARATE_PRODUCTS: dict[str, Callable[[StayAnalysis], DataFrame]] = {
    "typical_day": lambda a: typical_day(a.tagged),
}

# Stage shared by all four products; a products run stores it once.
SHARED_STAGES = ("tagged_rows",)


def monthly_analyses(sightings: DataFrame, pois: DataFrame, cfg: StayConfig) -> list[StayAnalysis]:
    """One analysis per month of ``cfg``."""
    return [StayAnalysis(sightings, pois, cfg.for_months(m)) for m in cfg.months]


def materialize(analysis: StayAnalysis, stages=SHARED_STAGES) -> StayAnalysis:
    """Store the given stages in the shared checkpoint folder and use the stored rows."""
    return analysis.store(*stages)


def product_rows(analyses: list[StayAnalysis], product: str) -> DataFrame:
    """The product of every analysis with its month as ``period``."""
    build = (PRODUCTS | SEPARATE_PRODUCTS)[product]
    parts = [with_period(build(a), a.cfg.period) for a in analyses]
    return reduce(lambda x, y: x.unionByName(y), parts)


def write_product(sightings: DataFrame, pois: DataFrame, product: str, target: str,
                  cfg: StayConfig) -> DataFrame:
    """Compute one product for each month of ``cfg``, store it, and read those periods back."""
    rows = product_rows(monthly_analyses(sightings, pois, cfg), product)
    schema = result_schema(rows)
    replace_periods(rows, target, cfg.months)
    return read_result(rows.sparkSession, target, schema, list(cfg.months))


def backfill_home_work_flows(sightings: DataFrame, pois: DataFrame, target: str,
                             cfg: StayConfig) -> DataFrame:
    """Home-work flows for several months, each month on its own, in one table."""
    return write_product(sightings, pois, "home_work_flows", target, cfg)


def write_home_moves(sightings: DataFrame, pois: DataFrame, target: str, cfg: StayConfig) -> DataFrame:
    """Store how many users moved their primary home between the two months of ``cfg``, and read it back.

    One row per pair of homes: ``from_loncol, from_latcol, to_loncol, to_latcol, users``.
    Each month is analysed on its own.  Users with a home in only one month have NULLs
    for the other.  The later month is the ``period`` that is replaced.
    """
    earlier, later = cfg.months
    homes = [a.homes.where("activity_tag = 'H_0'").select("uid", F.col("loncol").alias(f"{side}_loncol"), F.col("latcol").alias(f"{side}_latcol"))
             for side, a in zip(("from", "to"), monthly_analyses(sightings, pois, cfg), strict=True)]
    moves = (homes[0].join(homes[1], "uid", "full")
             .groupBy("from_loncol", "from_latcol", "to_loncol", "to_latcol").agg(F.count(F.lit(1)).alias("users")))
    rows = with_period(moves, later)
    replace_periods(rows, target, [later])
    return read_result(sightings.sparkSession, target, result_schema(rows), [later])


def run_products(sightings: DataFrame, pois: DataFrame, root: str, cfg: StayConfig) -> DataFrame:
    """Write all four products for the months of ``cfg`` from shared stages.

    The stays in labelled cells of each month are stored once in the
    checkpoint folder, then each product is written to ``root/<product>``
    (replacing its periods).  Returns ``product, rows``: the row count of
    each stored product over the run's periods, read back from storage.
    """
    analyses = [materialize(a) for a in monthly_analyses(sightings, pois, cfg)]
    spark = sightings.sparkSession
    sizes = []
    for product in PRODUCTS:
        rows = product_rows(analyses, product)
        target = f"{root.rstrip('/')}/{product}"
        replace_periods(rows, target, cfg.months)
        stored = read_result(spark, target, result_schema(rows), list(cfg.months))
        sizes.append(stored.groupBy().agg(F.count(F.lit(1)).alias("rows"))
                     .select(F.lit(product).alias("product"), "rows"))
    return reduce(lambda x, y: x.unionByName(y), sizes)


def step_row_counts(analysis: StayAnalysis) -> DataFrame:
    """Row counts after each stage, to see where data falls away.

    The sums per user and slot and the merged runs are stored once; every later
    count reads them, so only the first one reads the sightings again.
    """
    analysis.store("sums", "merged")
    rows = F.count(F.lit(1))
    is_cell = F.col("cell_row")
    counted = [
        analysis.scoped.agg(rows.alias("scope_observations")),
        analysis.sums.agg(F.coalesce(F.sum("located"), F.lit(0)).alias("locate_observations")),
        analysis.slots.agg(rows.alias("slot_positions")),
        analysis.merged.agg(rows.alias("merge_runs")),
        analysis.labelled_stays.agg(
            rows.alias("extract_stays"), F.count_if(is_cell).alias("cell_dwell"),
            F.count_if((F.col("rank") == 1) & F.col("eligible")).alias("eligible_users"),
            F.count_if(is_cell & F.col("activity_tag").isNotNull()).alias("all_places")),
    ]
    return reduce(lambda x, y: x.unionByName(y), [c.unpivot([], c.columns, "step", "rows") for c in counted])
