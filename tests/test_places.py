"""Labelling thresholds, ties and the one-pass labeller on small made-up users."""

import datetime as dt

from pyspark.sql import functions as F

from dwellkit import StayAnalysis, StayConfig
from dwellkit.operators import dwell, places
from dwellkit.plans.analysis import StayAnalysis as Analysis
from helpers import pois, sightings

CFG = StayConfig()


def cell_xy(i, j=0):
    return (CFG.lon0 + (10 + i) * CFG.dlon, CFG.lat0 + (10 + j) * CFG.dlat)


def planned_user(uid, plan, days=range(1, 21), cells=None):
    """Sightings of a user following ``plan`` [(HH:MM, poi), ...] every day of ``days``.

    Each place lasts until the next planned time (the last until the next day).
    Place ``poi`` sits in cell (10 + poi, 10).
    """
    rows = [(uid, f"2023-11-{d:02d} {hm}:00", poi) for d in days for hm, poi in plan]
    pois_ = {poi for _, poi in plan}
    return rows, [(uid, poi, cell_xy(poi)) for poi in sorted(pois_)]


def labelled(spark, rows, places_, cfg=CFG):
    a = StayAnalysis(sightings(spark, rows), pois(spark, places_), cfg)
    return {(r.loncol, r.latcol): r.activity_tag for r in a.labelled.collect()}, a


# 00:00-05:00 at place 0, then away: 05:00-08:00, 08:00-20:00 and 20:00-24:00.
NIGHT_PLAN = [("00:00", 0), ("05:00", 1), ("08:00", 2), ("20:00", 3)]


def test_home_threshold_is_inclusive(spark):
    rows, pl = planned_user(1, NIGHT_PLAN)
    tags, a = labelled(spark, rows, pl)
    night = {(r.loncol, r.latcol): r.duration_night for r in a.dwell.collect()}
    # The first slot is a run of its own, but here it is also the whole first stay.
    assert night[(10, 10)] == 20 * 18000
    assert tags[(10, 10)] == "H_0"
    # Ten minutes less on one night: 359,400 night seconds is below the threshold.
    rows = [r if r[1] != "2023-11-07 05:00:00" else (r[0], "2023-11-07 04:50:00", r[2]) for r in rows]
    tags, _ = labelled(spark, rows, pl)
    assert tags[(10, 10)] != "H_0"


def test_top_five_homes(spark):
    # Six places of one night hour each, above a lowered threshold of 30 minutes a day.
    plan = [(f"0{h}:00", h) for h in range(6)] + [("06:00", 6), ("12:00", 7)]
    rows, pl = planned_user(2, plan)
    cfg = StayConfig(home_seconds_per_day=1800)
    tags, _ = labelled(spark, rows, pl, cfg)
    homes = sorted(t for t in tags.values() if t and t.startswith("H_"))
    assert homes == ["H_0", "H_1", "H_2", "H_3", "H_4"]
    assert tags[(15, 10)] is not None and not tags[(15, 10)].startswith("H_")


def test_ties_break_by_cell(spark):
    # Places 0 and 1 tie with two night hours a day; every other place has less.
    plan = [("00:00", 1), ("02:00", 0), ("04:00", 2), ("05:30", 3), ("07:00", 4),
            ("20:30", 5), ("22:00", 6), ("23:30", 7)]
    rows, pl = planned_user(3, plan)
    tags, _ = labelled(spark, rows, pl, StayConfig(home_seconds_per_day=3600))
    assert tags[(10, 10)] == "H_0" and tags[(11, 10)] == "H_1"


def test_eligibility(spark):
    for days, cells, expect in [(19, 2, False), (20, 1, False), (20, 2, True)]:
        # With one cell, a ten-minute visit elsewhere (too short to be a stay)
        # still ends the run, so a stay starts every day.
        plan = [("00:00", 0), ("12:00", 1)] if cells == 2 else [("00:00", 0), ("12:00", 1), ("12:10", 0)]
        rows, pl = planned_user(4, plan, days=range(1, days + 1))
        # One extra sighting closes the last stay of the last day.
        rows.append((4, f"2023-11-{days + 1:02d} 00:00:00", 0))
        a = StayAnalysis(sightings(spark, rows), pois(spark, pl), CFG)
        profile = a.profile.first()
        assert (profile.days_count, profile.grids_count) == (days, cells)
        assert profile.eligible is expect


def test_other_ties_share_a_tag(spark):
    # Eleven unassigned cells with equal dwell all get O_0.
    # Home 00:00-08:00, then eleven places of 40 minutes each, then a long evening.
    plan = [("00:00", 0)] + [(f"{8 + (40 * i) // 60:02d}:{(40 * i) % 60:02d}", 1 + i)
                             for i in range(11)] + [("15:20", 12)]
    rows, pl = planned_user(5, plan)
    tags, _ = labelled(spark, rows, pl)
    others = [tags[(10 + p, 10)] for p in range(1, 12)]
    # Place 0 is the home and place 12 the work place, so the eleven lead the others.
    assert set(others) == {"O_0"} and len(others) == 11


def test_work_threshold_uses_weekdays(spark):
    # Day seconds from weekend stays count against the number of active weekdays.
    weekdays = [d for d in range(1, 31) if dt.date(2023, 11, d).weekday() < 5][:20]
    rows, pl = planned_user(6, [("00:00", 0), ("06:00", 2)], days=weekdays)
    rows.append((6, "2023-11-29 00:00:00", 0))
    pl.append((6, 1, cell_xy(1)))
    # Four Saturdays of 10 daytime hours: 144,000 s = 20 weekdays x 7,200 s.
    for d in (4, 11, 18, 25):
        rows += [(6, f"2023-11-{d:02d} 08:00:00", 1), (6, f"2023-11-{d:02d} 18:00:00", 2)]
    tags, a = labelled(spark, rows, pl)
    assert a.profile.first().showdays_work == 20
    day = {(r.loncol, r.latcol): r.duration_day for r in a.dwell.collect()}
    assert day[(11, 10)] == 144000
    assert tags[(11, 10)] == "W_0"


def test_one_pass_labels_equal_step_by_step(spark, data_root):
    folder = f"{data_root}/sf0.01"
    a = Analysis(spark.read.parquet(f"{folder}/sightings.parquet"),
                 spark.read.parquet(f"{folder}/user_pois.parquet"), CFG)
    cells = dwell.cells_per_user(a.stays)
    days = dwell.days_per_user(a.stays)
    eligible = dwell.eligible_users(cells, days, CFG)
    homes = places.home_places(a.ranks, eligible, CFG)
    non_home = places.non_home_cells(a.dwell, homes)
    works = places.work_places(places.work_ranks(non_home), a.weekdays, eligible, CFG)
    unassigned = places.unassigned_cells(a.dwell, homes, works)
    others = places.other_places(places.other_ranks(unassigned), eligible, CFG)
    step = places.all_places(homes, works, others)
    assert sorted(step.collect()) == sorted(a.places.collect())
    assert sorted(places.work_ranks(non_home).collect()) == sorted(a.work_ranks.collect())
    assert sorted(places.other_ranks(unassigned).collect()) == sorted(a.other_ranks.collect())
    assert sorted(eligible.collect()) == sorted(a.eligible.collect())
