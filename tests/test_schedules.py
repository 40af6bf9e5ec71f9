"""User numbering, trips and schedules on small made-up users."""

from pyspark.sql import types as T

from dwellkit import StayAnalysis, StayConfig
from dwellkit.operators.schedules import user_index
from helpers import A, B, C, pois, sightings


def test_index_orders_numbers_and_strings(spark):
    nums = spark.createDataFrame([(10,), (2,), (2,), (7,)], "uid long")
    assert {r.uid: r.reindex for r in user_index(nums, 3).collect()} == {2: 1, 7: 2, 10: 3}
    text = spark.createDataFrame([("2",), ("10",)], T.StructType([T.StructField("uid", T.StringType())]))
    assert {r.uid: r.reindex for r in user_index(text).collect()} == {"10": 1, "2": 2}


def test_index_has_no_gaps_across_partitions(spark):
    users = spark.range(0, 5000, 7).withColumnRenamed("id", "uid")
    got = sorted((r.uid, r.reindex) for r in user_index(users, 16).collect())
    assert [r for _, r in got] == list(range(1, len(got) + 1))
    assert [u for u, _ in got] == list(range(0, 5000, 7))


def commuter_with_errand(spark):
    rows = []
    for d in range(1, 21):
        day = f"2023-11-{d:02d}"
        rows += [(1, f"{day} 00:00:00", 0), (1, f"{day} 00:10:00", 0), (1, f"{day} 12:00:00", 2),
                 (1, f"{day} 12:10:00", 0), (1, f"{day} 14:00:00", 1), (1, f"{day} 16:00:00", 0)]
    places_ = [(1, 0, A), (1, 1, B), (1, 2, C)]
    return StayAnalysis(sightings(spark, rows), pois(spark, places_), StayConfig())


def test_trip_over_a_short_stay_and_last_trip(spark):
    a = commuter_with_errand(spark)
    trips = sorted(a.trips.collect(), key=lambda r: r.stime)
    # The ten minutes at C are too short to be a stay: A -> A with a 600 s gap.
    assert trips[0].stype == "H_0" and trips[0].etype == "H_0" and trips[0].duration == 600
    last = trips[-1]
    assert (last.etime, last.eloncol, last.elatcol, last.etype, last.duration) == (None,) * 5
    assert sum(r.etype is None for r in trips) == 1
