"""Stay detection edge cases on small inputs built here."""

from pyspark.sql import functions as F

from dwellkit import StayAnalysis, StayConfig
from dwellkit.operators import positions
from helpers import A, B, C, pois, sightings

CFG = StayConfig()


def analysis(spark, rows, places=None):
    places = places or [(1, 0, A), (1, 1, B), (1, 2, C)]
    return StayAnalysis(sightings(spark, rows), pois(spark, places), CFG)


def stays_of(a):
    return [(r.stime.strftime("%H:%M"), r.etime.strftime("%H:%M"), r.duration)
            for r in a.stays.orderBy("stime").collect()]


def t(day, hm):
    return f"2023-11-{day:02d} {hm}:00"


def test_mean_before_grid(spark):
    a = analysis(spark, [(1, t(1, "08:01"), 0), (1, t(1, "08:02"), 1)])
    row = a.slots.first()
    assert (row.loncol, row.latcol) == (319, 208)


def test_first_slot_is_its_own_run(spark):
    a = analysis(spark, [(1, t(1, "08:00"), 0), (1, t(1, "08:10"), 0), (1, t(1, "09:00"), 1)])
    assert stays_of(a) == [("08:10", "09:00", 3000)]


def test_first_stay_can_be_lost(spark):
    a = analysis(spark, [(1, t(1, "08:00"), 0), (1, t(1, "08:20"), 0), (1, t(1, "08:40"), 1)])
    assert stays_of(a) == []


def test_last_run_ends_at_its_last_slot(spark):
    a = analysis(spark, [(1, t(1, "08:00"), 0), (1, t(1, "09:00"), 1), (1, t(1, "09:30"), 1)])
    assert stays_of(a) == [("08:00", "09:00", 3600), ("09:00", "09:30", 1800)]


def test_gaps_have_no_limit(spark):
    a = analysis(spark, [(1, t(1, "00:00"), 0), (1, t(4, "00:00"), 1)])
    assert [r.duration for r in a.stays.collect()] == [259200]
    assert a.days.first().days_count == 1


def test_cells_compare_as_integers(spark):
    # Cells (1, 23) and (12, 3) would look equal if their digits were joined.
    lon0, dlon, lat0, dlat = CFG.lon0, CFG.dlon, CFG.lat0, CFG.dlat
    p = (lon0 + 1 * dlon, lat0 + 23 * dlat)
    q = (lon0 + 12 * dlon, lat0 + 3 * dlat)
    a = analysis(spark, [(1, t(1, "08:00"), 0), (1, t(1, "08:10"), 1)], [(1, 0, p), (1, 1, q)])
    rows = a.changes.orderBy("stime").collect()
    assert [(r.loncol, r.latcol) for r in rows] == [(1, 23), (12, 3)]
    assert [r.statuschange for r in rows] == [None, 1]


def test_duplicate_place_rows_weight_the_mean(spark):
    a = analysis(spark, [(1, t(1, "08:00"), 0)], [(1, 0, A), (1, 0, B)])
    assert a.located.count() == 2
    row = a.slots.first()
    assert (row.loncol, row.latcol) == (319, 208)


def test_slot_without_valid_coordinates_is_dropped(spark):
    bad = (float("nan"), None)
    a = analysis(spark, [(1, t(1, "08:00"), 0), (1, t(1, "08:10"), 1)], [(1, 0, A), (1, 1, bad)])
    assert [r.stime.strftime("%H:%M") for r in a.slots.collect()] == ["08:00"]


def test_wall_clock_under_a_zone_with_daylight_saving(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        a = analysis(spark, [(1, t(5, "00:00"), 0), (1, t(5, "00:10"), 0), (1, t(5, "04:00"), 1),
                             (1, t(5, "04:10"), 0)])
        # 2023-11-05 repeats 01:00-02:00 in New York; wall-clock time does not.
        assert stays_of(a) == [("00:10", "04:00", 13800)]
    finally:
        spark.conf.unset("spark.sql.session.timeZone")


def test_scope_uses_date_not_stime(spark):
    rows = [(1, "2023-10-31 23:55:00", 0)]
    df = sightings(spark, rows).withColumn("date", F.lit("20231101"))
    a = StayAnalysis(df, pois(spark, [(1, 0, A)]), CFG)
    assert a.scoped.count() == 1


def test_exact_region_match(spark):
    df = sightings(spark, [(1, t(1, "08:00"), 0)]).withColumn("city", F.lit(" V0110000"))
    a = StayAnalysis(df, pois(spark, [(1, 0, A)]), CFG)
    assert a.scoped.count() == 0


def test_empty_input_keeps_schemas(spark):
    a = analysis(spark, [])
    for stage in ("stays", "home_work_flows", "trip_hour_counts", "stay_hour_counts"):
        df = getattr(a, stage)
        assert df.count() == 0
        assert df.columns


def test_a_sighting_without_place_number_is_nowhere(spark):
    rows = sightings(spark, [(1, "2023-11-01 08:00:00", None)])
    assert StayAnalysis(rows, pois(spark, [(1, None, A)]), StayConfig()).slots.count() == 0


def test_more_rows_get_more_tasks_and_not_larger_ones(spark, monkeypatch):
    monkeypatch.setattr(positions, "TASK_ROWS", 100, raising=False)
    users = range(1, 301)
    a = analysis(spark, [(u, t(1, f"{hour:02d}:00"), 0) for u in users for hour in range(9)], [(u, 0, A) for u in users])
    per_task = [r["count"] for r in a.slots.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(per_task) == 2700
    assert len(per_task) > 20 and max(per_task) < 300
