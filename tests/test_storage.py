"""Result tables, ingest and the monthly jobs: writes, reruns and restarts."""

import datetime

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from dwellkit import StayConfig
from dwellkit.plans import monthly
from dwellkit.sources import sinks
from dwellkit.sources.schemas import SIGHTINGS_SCHEMA, USER_POIS_SCHEMA
from helpers import rows_of


@pytest.fixture(scope="module")
def inputs(spark, data_root):
    folder = f"{data_root}/sf0.001"
    return (spark.read.schema(SIGHTINGS_SCHEMA).parquet(f"{folder}/sightings.parquet"),
            spark.read.schema(USER_POIS_SCHEMA).parquet(f"{folder}/user_pois.parquet"))


def small_frame(spark):
    return spark.createDataFrame([(1, "a"), (2, "b"), (2, "b")], "n long, s string")


def test_save_refuses_an_existing_target(spark, scratch):
    target = f"{scratch}/t"
    sinks.save_result(small_frame(spark), target, "202311")
    before = rows_of(spark.read.parquet(target))
    with pytest.raises(AnalysisException):
        sinks.save_result(small_frame(spark).limit(1), target, "202312")
    assert rows_of(spark.read.parquet(target)) == before


def test_append_keeps_rows_and_repeats(spark, scratch):
    target = f"{scratch}/t"
    sinks.save_result(small_frame(spark), target, "202311")
    sinks.append_result(small_frame(spark), target, "202312")
    df = sinks.read_result(spark, target)
    assert df.count() == 6
    assert df.filter(F.col("period") == "202311").count() == 3
    with pytest.raises(FileNotFoundError):
        sinks.append_result(small_frame(spark), f"{scratch}/missing", "202312")


def test_replace_periods_is_idempotent(spark, scratch):
    target = f"{scratch}/t"
    rows = sinks.with_period(small_frame(spark), "202311")
    sinks.replace_periods(rows, target)
    sinks.replace_periods(sinks.with_period(small_frame(spark), "202312"), target)
    sinks.replace_periods(rows, target)
    df = sinks.read_result(spark, target)
    assert df.groupBy("period").count().orderBy("period").collect() == [("202311", 3), ("202312", 3)]


def test_monthly_rerun_gives_the_same_rows(spark, scratch, inputs):
    sightings, pois = inputs
    target = f"{scratch}/flows"
    first = rows_of(monthly.write_product(sightings, pois, "home_work_flows", target, StayConfig()))
    second = rows_of(monthly.write_product(sightings, pois, "home_work_flows", target, StayConfig()))
    assert first == second and sum(first.values()) > 0


def test_products_run_restart_does_not_double(spark, scratch, inputs):
    sightings, pois = inputs
    first = {r.product: r.rows for r in monthly.run_products(sightings, pois, scratch, StayConfig()).collect()}
    # A second run over the same folder stands for a restart after a stop.
    second = {r.product: r.rows for r in monthly.run_products(sightings, pois, scratch, StayConfig()).collect()}
    assert first == second
    assert set(first) == set(monthly.PRODUCTS) and all(v > 0 for v in first.values())


def test_months_never_pool(spark, scratch, inputs):
    sightings, pois = inputs
    cfg = StayConfig(months=("202310", "202311"))
    df = monthly.backfill_home_work_flows(sightings, pois, f"{scratch}/b", cfg)
    alone = monthly.write_product(sightings, pois, "home_work_flows", f"{scratch}/n", StayConfig())
    assert rows_of(df.filter(F.col("period") == "202311")) == rows_of(alone)


def test_required_columns_are_checked(spark, inputs):
    sightings, pois = inputs
    with pytest.raises(ValueError, match="poi_id"):
        monthly.monthly_analyses(sightings.drop("poi_id"), pois, StayConfig())


def test_a_rerun_that_finds_nothing_empties_its_period(spark, scratch, inputs):
    sightings, pois = inputs
    target = f"{scratch}/flows"
    monthly.write_product(sightings, pois, "home_work_flows", target, StayConfig())
    sinks.replace_periods(sinks.with_period(sinks.read_result(spark, target).drop("period").limit(3), "202312"),
                          target, ["202312"])
    again = monthly.write_product(sightings.limit(0), pois, "home_work_flows", target, StayConfig())
    assert again.count() == 0
    assert {r.period for r in sinks.read_result(spark, target).collect()} == {"202312"}
