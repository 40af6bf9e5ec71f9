"""One made-up commuter through November 2023, checkable by hand."""

import datetime as dt

import pytest

from dwellkit import StayAnalysis, StayConfig
from helpers import A, B, C, pois, sightings


@pytest.fixture(scope="module")
def commuter(spark):
    rows = []
    for day in range(1, 31):
        d = dt.date(2023, 11, day)
        stamp = d.strftime("%Y-%m-%d")
        if d.weekday() < 5:
            plan = [("00:00", 0), ("09:00", 1), ("18:00", 0)]
        else:
            plan = [("00:00", 0), ("14:00", 2), ("16:00", 0)]
        rows += [(7, f"{stamp} {hm}:00", poi) for hm, poi in plan]
    return StayAnalysis(sightings(spark, rows), pois(spark, [(7, 0, A), (7, 1, B), (7, 2, C)]),
                        StayConfig())


def test_counts(commuter):
    assert commuter.slots.count() == 90
    assert commuter.merged.count() == 61
    assert commuter.stays.count() == 60
    profile = commuter.profile.first()
    assert (profile.days_count, profile.showdays_work) == (30, 22)


def test_places(commuter):
    got = {(r.loncol, r.latcol): (r.activity_tag, r.duration_day, r.duration_night)
           for r in commuter.labelled.collect()}
    assert got == {(298, 195): ("H_0", 518400, 1281600),
                   (340, 222): ("W_0", 712800, 0),
                   (319, 208): ("O_0", 57600, 0)}


def test_flows(commuter):
    assert [r["count"] for r in commuter.home_work_flows.collect()] == [1]
    assert [r["count"] for r in commuter.home_work_other_flows.collect()] == [1]


def test_stay_schedule(commuter):
    got = {(r.type, r.shour, r.ehour): r["count"] for r in commuter.stay_hour_counts.collect()}
    assert got == {("H_0", "00", "09"): 1, ("H_0", "16", "09"): 4, ("H_0", "16", "14"): 4,
                   ("H_0", "18", "09"): 17, ("H_0", "18", "14"): 4, ("W_0", "09", "18"): 22,
                   ("O_0", "14", "16"): 8}


def test_trip_schedule(commuter):
    got = {(r.stype, r.etype, r.shour): r["count"] for r in commuter.trip_hour_counts.collect()}
    assert got == {("H_0", "W_0", "09"): 22, ("W_0", "H_0", "18"): 21, ("H_0", "O_0", "14"): 8,
                   ("O_0", "H_0", "16"): 8, ("W_0", None, "18"): 1}
    assert {r.reindex for r in commuter.trip_hour_counts.collect()} == {1}
