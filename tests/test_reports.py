"""Approximate reports against exact brute-force answers."""

import datetime
import math

import pytest
from pyspark.sql import functions as F

from dwellkit import jobs
from dwellkit.operators import reports


@pytest.fixture(scope="module")
def folder(data_root):
    return f"{data_root}/sf0.01"


def test_users_per_cell_within_five_percent(spark, folder):
    est = {(r.loncol, r.latcol): r.users_est for r in jobs.approx_users_per_cell(spark, folder).collect()}
    stays = jobs.extract_stays(spark, folder)
    exact = {(r.loncol, r.latcol): r.n for r in
             stays.groupBy("loncol", "latcol").agg(F.count_distinct("uid").alias("n")).collect()}
    assert est.keys() == exact.keys()
    assert all(abs(est[k] - n) <= 0.05 * n for k, n in exact.items())


def test_duration_quantiles_are_near_ranks(spark, folder):
    got = {r.kind: (r.p50, r.p90) for r in jobs.approx_stay_duration_quantiles(spark, folder).collect()}
    tagged = jobs.analysis(spark, folder).tagged
    by_kind = {}
    for r in tagged.select(F.substring("activity_tag", 1, 1).alias("k"), "duration").collect():
        by_kind.setdefault(r.k, []).append(r.duration)
    assert got.keys() == by_kind.keys()
    for kind, values in by_kind.items():
        values.sort()
        n = len(values)
        for q, v in zip((0.5, 0.9), got[kind]):
            assert v in values
            low = sum(1 for x in values if x < v)
            high = sum(1 for x in values if x <= v)
            assert low - 0.01 * n <= q * n <= high + 0.01 * n


def test_duration_bands_at_their_bounds(spark):
    rows = [(1, "H_0", d) for d in (1800, 3599, 3600, 7199, 7200, 14400, 28799, 28800, 90000)]
    tagged = spark.createDataFrame(rows, "uid long, activity_tag string, duration long")
    got = {(r.band, r.band_start_seconds): (r.stays, r.seconds, r.users)
           for r in reports.stay_duration_histogram(tagged).collect()}
    assert got == {("<1h", 0): (2, 5399, 1), ("1h-2h", 3600): (2, 10799, 1),
                   ("2h-4h", 7200): (1, 7200, 1), ("4h-8h", 14400): (2, 43199, 1),
                   (">=8h", 28800): (2, 118800, 1)}


def test_quarantine_counts_each_failed_check(spark):
    # Made-up rows: one fails two checks, one is clean, one repeats a failure.
    quarantine = spark.createDataFrame(
        [(1, "20231101", "bad_stime;missing_poi_id"), (2, "20231101", "bad_stime"),
         (2, "20231101", "bad_stime"), (None, None, "bad_date;missing_uid")],
        "uid long, date string, reason string")
    got = {(r.reason, r.date): (r.sightings, r.users)
           for r in reports.quarantine_reasons(quarantine).collect()}
    assert got == {("bad_stime", "20231101"): (3, 2), ("missing_poi_id", "20231101"): (1, 1),
                   ("bad_date", None): (1, 0), ("missing_uid", None): (1, 0)}


def test_home_work_distance_of_known_cells(spark):
    pairs = spark.createDataFrame(
        [(1, 10, 20, "H_0", 13, 24, "W_0"), (2, 5, 5, "H_0", 5, 5, "W_1")],
        "uid long, hloncol int, hlatcol int, htype string, wloncol int, wlatcol int, wtype string")
    got = {r.uid: (r.cell_steps, r.distance_km)
           for r in reports.home_work_distance(pairs, jobs.DEFAULT.dlat).collect()}
    assert got[1][0] == 5.0 and abs(got[1][1] - 2.5) < 1e-3
    assert got[2] == (0.0, 0.0)


def test_od_cells_leave_out_last_stays(spark):
    trips = spark.createDataFrame(
        [(1, datetime.datetime(2023, 11, 1, 8, 5), 1, 1, "H_0", 2, 2, "W_0"),
         (2, datetime.datetime(2023, 11, 1, 8, 55), 1, 1, "H_0", 2, 2, "W_0"),
         (2, datetime.datetime(2023, 11, 1, 8, 59), 1, 1, "H_0", 2, 2, "W_0"),
         (3, datetime.datetime(2023, 11, 1, 9, 0), 2, 2, "W_0", None, None, None)],
        "uid long, stime timestamp_ntz, sloncol int, slatcol int, stype string, "
        "eloncol int, elatcol int, etype string")
    got = [tuple(r) for r in reports.od_cells_by_hour(trips).collect()]
    assert got == [(1, 1, 2, 2, "08", 3, 2)]


def test_coverage_profile_has_every_user_with_a_stay(spark, folder):
    profile = jobs.user_coverage_profile(spark, folder)
    stays = jobs.extract_stays(spark, folder)
    assert profile.count() == stays.select("uid").distinct().count()
    assert profile.agg(F.sum("stays")).first()[0] == stays.count()
    eligible = {r.uid for r in profile.filter("eligible").collect()}
    assert eligible == {r.uid for r in jobs.eligible_users(spark, folder).collect()}


def test_commute_bands_count_primary_pairs_once(spark):
    rows = [(1, "H_0", "W_0", 0.0), (2, "H_0", "W_0", 1.0), (3, "H_0", "W_0", 2.999),
            (4, "H_0", "W_0", 20.0), (5, "H_0", "W_1", 4.0), (6, "H_1", "W_0", 4.0),
            (7, "H_0", "W_0", 7.5)]
    distances = spark.createDataFrame(
        [(uid, h, w, 0, 0, 1, 1, km, km) for uid, h, w, km in rows],
        "uid long, htype string, wtype string, hloncol int, hlatcol int, wloncol int, "
        "wlatcol int, cell_steps double, distance_km double")
    got = {(r.band, r.band_start_km): r.users
           for r in reports.commute_length_by_home_cell(distances).collect()}
    assert got == {("<1km", 0.0): 1, ("1-3km", 1.0): 2, ("5-10km", 5.0): 1, (">=20km", 20.0): 1}


def test_stay_time_is_cut_at_clock_hours(spark):
    tagged = spark.createDataFrame(
        [(1, datetime.datetime(2023, 11, 1, 22, 50), "H_0", 12000),
         (2, datetime.datetime(2023, 11, 2, 9, 0), "W_0", 3600)],
        "uid long, stime timestamp_ntz, activity_tag string, duration long")
    got = {(r.kind, r.hour): (r.seconds, r.users) for r in reports.stay_time_by_hour(tagged).collect()}
    assert got == {("H", "22"): (600, 1), ("H", "23"): (3600, 1), ("H", "00"): (3600, 1),
                   ("H", "01"): (3600, 1), ("H", "02"): (600, 1), ("W", "09"): (3600, 1)}


def test_stay_time_by_hour_adds_up_to_kind_totals(spark, folder):
    by_hour = {r.kind: r.s for r in jobs.stay_time_by_hour(spark, folder)
               .groupBy("kind").agg(F.sum("seconds").alias("s")).collect()}
    totals = {r.kind: r.seconds for r in jobs.stay_time_by_tag_type(spark, folder).collect()}
    assert by_hour == totals


def test_night_trips_and_range_by_hand(spark):
    t = datetime.datetime
    stays = spark.createDataFrame(
        [(1, t(2023, 11, 1, 22), t(2023, 11, 3, 3), 0, 0, 104400), (1, t(2023, 11, 3, 3), t(2023, 11, 3, 4), 4, 0, 3600),
         (2, t(2023, 11, 2, 2), t(2023, 11, 2, 4), 0, 0, 7200)],
        "uid long, stime timestamp_ntz, etime timestamp_ntz, loncol int, latcol int, duration long")
    nights = {(r.night.day, r.loncol): r.users for r in reports.night_population_by_cell(stays).collect()}
    assert nights == {(2, 0): 2, (3, 4): 1}
    trips = spark.createDataFrame([("H_0", "W_0", 0, 0, 3, 4), ("W_0", None, 3, 4, None, None), ("H_0", "H_0", 1, 1, 1, 1)],
                                  "stype string, etype string, sloncol int, slatcol int, eloncol int, elatcol int")
    got = {tuple(r) for r in reports.trips_by_kind_and_distance(trips).collect()}
    assert got == {("H", "W", 3, 1), ("W", None, None, 1), ("H", "H", 0, 1)}
    ranges = {r.uid: (r.radius_km, r.entropy) for r in reports.mobility_range_per_user(stays).collect()}
    p = 3600 / 108000
    assert ranges[2] == (0, 0)
    assert ranges[1] == pytest.approx((2 * math.sqrt(p * (1 - p)), -p * math.log(p) - (1 - p) * math.log(1 - p)))


def test_reports_store_nothing(spark, folder):
    a = jobs.analysis(spark, folder)
    assert a.moves.columns[0] == "uid" and "duration" in a.tagged_rows.columns
    assert not a._stored
