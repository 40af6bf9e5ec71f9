"""Rhythm groups, day patterns, activity areas and anonymous flows on small made-up inputs."""

import collections
import datetime
import itertools
import random

import numpy as np
import pytest

from pyspark.sql import functions as F

from dwellkit.operators import patterns
from dwellkit.operators.areas import activity_areas, anonymous_flows
from dwellkit.operators.patterns import frequent_day_patterns
from dwellkit.operators.rhythms import daily_rhythm_groups
from dwellkit.operators.schedules import typical_day

MONDAY = datetime.datetime(2023, 11, 6)


def tagged(spark, rows):
    """Tagged stays from (uid, start hour, end hour, tag), hours counted from a Monday."""
    data = [(uid, uid, MONDAY + datetime.timedelta(hours=a), MONDAY + datetime.timedelta(hours=b), tag, int((b - a) * 3600)) for uid, a, b, tag in rows]
    return spark.createDataFrame(data, "uid long, reindex int, stime timestamp_ntz, etime timestamp_ntz, activity_tag string, duration long")


def test_typical_day_cuts_stays_and_breaks_ties(spark):
    rows = [(1, 0.5, 1, "O_0"), (1, 24.5, 25, "W_1"), (1, 48.5, 49, "W_0"),  # a tie at midnight on three weekdays
            (1, 23, 24, "H_0"), (1, 119, 121, "H_1")]  # from Friday into Saturday
    got = {(r.day_kind, r.hour): (r.activity_tag, r.seconds, round(r.share, 3)) for r in typical_day(tagged(spark, rows)).collect()}
    assert got == {("weekday", "00"): ("W_0", 1800, 0.333), ("weekday", "23"): ("H_0", 3600, 0.5), ("weekend", "00"): ("H_1", 3600, 1.0)}


def least_squares(points, groups):
    """Least sum of squares over every way to put the points into groups."""
    best = np.inf
    for labels in itertools.product(range(groups), repeat=len(points) - 1):
        labels = np.array((0, *labels))
        best = min(best, sum(((own - own.mean(axis=0)) ** 2).sum() for k in range(groups) if len(own := points[labels == k])))
    return best


def test_rhythm_groups_are_near_the_best(spark):
    rng, rows = random.Random(6), []
    for uid in range(9):
        cuts = sorted(rng.sample(range(1, 24), 2))
        for a, b, tag in zip([0, *cuts], [*cuts, 24], rng.choice([("H_0", "W_0", "O_1"), ("W_0", "H_0", "H_1")]), strict=True):
            rows.append((uid, a, b, tag))
    rows += [(9, a, b, tag) for uid, a, b, tag in rows if uid == 8]  # user 9 lives like user 8
    users, groups = daily_rhythm_groups(tagged(spark, rows), groups=3)
    found = {r.uid: r for r in users.collect()}
    points = np.zeros((10, 72))
    for uid, a, b, tag in rows:
        points[uid, [3 * hour + "HWO".index(tag[0]) for hour in range(a, b)]] = 1
    assert sum(r.distance ** 2 for r in found.values()) <= 1.1 * least_squares(points, 3)
    assert found[8].group_no == found[9].group_no
    sizes = collections.Counter(r.group_no for r in found.values())
    assert [(r.group_no, r.users) for r in groups.orderBy("group_no").collect()] == sorted(sizes.items())
    assert [n for _, n in sorted(sizes.items())] == sorted(sizes.values(), reverse=True)


def test_few_profiles_make_few_groups(spark):
    users, groups = daily_rhythm_groups(tagged(spark, [(1, 0, 5, "H_0"), (2, 0, 5, "H_1"), (3, 0, 5, "W_0")]))
    assert groups.count() == 2 and {r.distance for r in users.collect()} == {0.0}
    assert daily_rhythm_groups(tagged(spark, []))[0].count() == 0


def test_day_patterns_equal_all_subsequences(spark):
    rng, rows = random.Random(2), []
    for uid, day in itertools.product(range(6), range(5)):
        hours = sorted(rng.sample(range(24), rng.randint(1, 6)))
        rows += [(uid, 24 * day + h, 24 * day + h + 0.5, rng.choice(["H_0", "W_0", "O_1"])) for h in hours]
    rows.append((7, 20, 48, "H_0"))  # ends at midnight: two days
    days = collections.defaultdict(list)
    for uid, a, b, tag in sorted(rows):
        for day in range(int(a // 24), int((b - 0.1) // 24) + 1):
            days[uid, day].append(tag)
    counts, users = collections.Counter(), collections.defaultdict(set)
    for (uid, _), tags in days.items():
        places = [tag for tag, _ in itertools.groupby(tags)]
        for pattern in {p for n in range(1, len(places) + 1) for p in itertools.combinations(places, n)}:
            counts[pattern] += 1
            users[pattern].add(uid)
    want = {(">".join(p), len(p), n, len(users[p])) for p, n in counts.items() if n >= 0.1 * len(days)}
    assert {tuple(r) for r in frequent_day_patterns(tagged(spark, rows), 0.1).collect()} == want


def test_days_with_the_same_pattern_stay_in_many_tasks(spark, monkeypatch):
    durable, per_task = patterns.durable, []

    def watched(df):
        rows = durable(df)
        if "at" in rows.columns:
            per_task.append([r["count"] for r in rows.groupBy(F.spark_partition_id()).count().collect()])
        return rows

    monkeypatch.setattr(patterns, "durable", watched)
    settings = {"spark.sql.adaptive.coalescePartitions.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {k: spark.conf.get(k) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        rows = [(uid, *stay) for uid in range(400) for stay in ((1, 8, "H_0"), (9, 17, "W_0"))]
        found = frequent_day_patterns(tagged(spark, rows)).collect()
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    assert {tuple(r) for r in found} == {("H_0", 1, 400, 400), ("W_0", 1, 400, 400), ("H_0>W_0", 2, 400, 400)}
    assert sum(per_task[1]) == 400 and max(per_task[1]) < 200


def test_areas_join_busy_neighbours(spark):
    seconds = {(0, 0): 50, (1, 1): 40, (2, 1): 40, (-5, 3): 50, (-5, 9): 40, (9, 9): 39, (0, -1): 1}
    stays = [(k % 3, x, y, s) for k, ((x, y), s) in enumerate(seconds.items())] + [(1, 0, 0, 0)]
    table = spark.createDataFrame(stays, "uid long, loncol int, latcol int, duration long")
    assert {tuple(r) for r in activity_areas(table).collect()} == {(0, 0, 3, 130, 3), (-5, 3, 1, 50, 1), (-5, 9, 1, 40, 1)}
    assert activity_areas(table.limit(0)).count() == 0


@pytest.mark.parametrize("groups, want", [
    # (users, home, work): enough in one cell, enough in a block of two, and the rest together
    ([(12, (0, 0), (5, 5)), (6, (2, -2), (8, 8)), (5, (3, -1), (9, 9)), (10, (900, 0), (0, 0))],
     {(1, 0, 0, 5, 5, 12), (2, 2, -2, 8, 8, 11), (1, 900, 0, 0, 0, 10)}),
    # three users are left, so the flows of the largest released size join them
    ([(12, (0, 0), (5, 5)), (6, (2, -2), (8, 8)), (5, (3, -1), (9, 9)), (3, (900, 0), (0, 0))],
     {(1, 0, 0, 5, 5, 12), (None, None, None, None, None, 14)}),
    ([(9, (0, 0), (5, 5))], set()),
    ([], set()),
])
def test_no_flow_shows_few_users(spark, groups, want):
    uid = itertools.count()
    rows = [(next(uid), *home, "H_0", *work, "W_0") for n, home, work in groups for _ in range(n)]
    rows += [(0, 7, 7, "H_1", 7, 7, "W_0")] * 20  # only primary places count
    pairs = spark.createDataFrame(rows, "uid long, hloncol int, hlatcol int, htype string, wloncol int, wlatcol int, wtype string")
    assert {tuple(r) for r in anonymous_flows(pairs).collect()} == want
