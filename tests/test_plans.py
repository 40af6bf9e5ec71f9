"""Physical plans: filters reach the scan, no Python or Cartesian steps, one user shuffle."""

import re

import pytest

from dwellkit import jobs
from dwellkit.plans.monthly import step_row_counts


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def folder(data_root):
    return f"{data_root}/sf0.001"


def test_scope_filters_reach_the_scan(spark, folder):
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    try:
        plan = plan_of(jobs.home_work_flows(spark, folder))
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")
    scans = re.findall(r"PushedFilters: \[([^\]]*)\], ReadSchema: (struct<[^>]*>)", plan)
    pushed, schema = [s for s in scans if "stime" in s[1]][0]
    assert "EqualTo(province,011)" in pushed and "EqualTo(city,V0110000)" in pushed
    assert "StringStartsWith(date,202311)" in pushed
    assert "recv_time" not in schema


@pytest.mark.parametrize("job", [jobs.home_work_flows, jobs.home_work_other_flows,
                                 jobs.stay_hour_counts, jobs.trip_hour_counts, jobs.all_places])
def test_no_python_or_cartesian_steps(spark, folder, job):
    plan = plan_of(job(spark, folder))
    for step in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert step not in plan


def test_flows_shuffle_users_once(spark, folder):
    plan = plan_of(jobs.home_work_flows(spark, folder))
    by_user = re.findall(r"Exchange hashpartitioning\(uid#\d+L, \d+\)", plan)
    assert len(by_user) == 1
    # Every window of the chain is partitioned by the user.
    for spec in re.findall(r"windowspecdefinition\(([^,)]*)", plan):
        assert spec.startswith("uid#")
    assert plan.count("FileScan parquet") == 2


def test_places_need_no_join_on_stays(spark, folder):
    plan = plan_of(jobs.all_places(spark, folder))
    assert "SortMergeJoin" not in plan
    assert plan.count("FileScan parquet") == 2


def test_large_place_tables_are_not_joined_by_shuffle(spark, folder):
    """With broadcasting off (a place table too big for it), the slot counts still
    move once after their aggregation: one shuffle by user, no join shuffles."""
    previous = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = plan_of(jobs.home_work_flows(spark, folder)).split("== Initial Plan ==")[0]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", previous)
    assert "Join" not in plan
    exchanges = re.findall(r"Exchange hashpartitioning\(([^)]*)\)", plan)
    by_user = [e for e in exchanges if re.fullmatch(r"uid#\d+L, \d+", e)]
    assert len(by_user) == 1
    assert len(exchanges) == 3  # slot counts, the user shuffle, the flow keys


def test_region_counts_are_aggregated_before_the_region_join(spark, folder):
    """Even without broadcasting, raw sightings never meet a join: the only join
    sits above every aggregate, so a hot region is counted map-side first."""
    previous = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = plan_of(jobs.sightings_by_region(spark, folder)).split("== Initial Plan ==")[0]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", previous)
    assert plan.count("Join") == 1
    assert plan.index("Join") < plan.index("HashAggregate")


def test_step_counts_read_the_sightings_twice(spark, folder):
    """Once for the stored sums, with the places, and once for the scoped rows."""
    analysis = jobs.analysis(spark, folder)
    assert plan_of(analysis.sums).count("FileScan parquet") == 2
    assert plan_of(step_row_counts(analysis)).count("FileScan parquet") == 1


def _exchanges(df) -> int:
    return len(re.findall(r"Exchange ", plan_of(df).split("== Initial Plan ==")[0]))


def test_coverage_and_distance_add_no_shuffle(spark, folder):
    """Both reports run on the partitioning their input already has."""
    assert _exchanges(jobs.user_coverage_profile(spark, folder)) == _exchanges(
        jobs.extract_stays(spark, folder))
    assert _exchanges(jobs.home_work_distance(spark, folder)) == _exchanges(
        jobs.home_work_pairs(spark, folder))
