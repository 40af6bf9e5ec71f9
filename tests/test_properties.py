"""Invariants on random made-up trajectories."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from dwellkit import StayAnalysis, StayConfig
from helpers import pois, rows_of, sightings

CFG = StayConfig(min_days=3)
START = dt.datetime(2023, 11, 1)

visits = st.lists(
    st.tuples(st.integers(1, 3), st.integers(0, 30 * 144 - 1), st.integers(0, 5)),
    min_size=20, max_size=200)


def build(spark, rows):
    data = [(u, (START + dt.timedelta(minutes=10 * s, seconds=7)).strftime("%Y-%m-%d %H:%M:%S"), p)
            for u, s, p in rows]
    places = [(u, p, (116.0 + 0.01 * p, 39.9 + 0.01 * (p % 3))) for u in (1, 2, 3) for p in range(6)]
    return StayAnalysis(sightings(spark, data), pois(spark, places), CFG)


@settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))
@given(visits)
def test_invariants(spark, rows):
    a = build(spark, rows)
    stays = sorted(a.stays.collect(), key=lambda r: (r.uid, r.stime))
    for prev, cur in zip(stays, stays[1:]):
        if prev.uid == cur.uid:
            assert prev.etime <= cur.stime
    assert all(r.duration % 600 == 0 and r.duration >= 1800 for r in stays)
    for r in a.split.collect():
        assert r.day_seconds >= 0 and r.night_seconds >= 0
        assert r.day_seconds + r.night_seconds == r.duration and r.day_seconds <= 86400
    assert a.merged.agg(F.sum("flag")).first()[0] == (a.slots.count() or None)
    places = a.places.collect()
    assert len({(p.uid, p.loncol, p.latcol) for p in places}) == len(places)
    for kind in "HWO":
        for uid in {p.uid for p in places}:
            ranks = sorted({int(p.activity_tag[2:]) for p in places
                            if p.uid == uid and p.activity_tag[0] == kind})
            assert ranks == list(range(len(ranks)))
    assert a.home_work_flows.agg(F.sum("count")).first()[0] == (a.pairs.count() or None)
    tagged = a.tagged.count()
    assert a.stay_hour_counts.agg(F.sum("count")).first()[0] == (tagged or None)
    assert a.trip_hour_counts.agg(F.sum("count")).first()[0] == (tagged or None)
    index = sorted(r.reindex for r in a.index.collect())
    assert index == list(range(1, len(index) + 1))
    trips = a.trips.collect()
    for uid in {t.uid for t in trips}:
        assert sum(1 for t in trips if t.uid == uid and t.etype is None) == 1


def test_independent_of_partitioning_and_zone(spark):
    rows = [(u, (17 * u + 37 * i) % (30 * 144), (i * u) % 6) for u in (1, 2, 3) for i in range(300)]
    base = rows_of(build(spark, rows).trip_hour_counts)
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        data = build(spark, list(reversed(rows)))
        assert rows_of(data.trip_hour_counts) == base
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
        spark.conf.unset("spark.sql.session.timeZone")
