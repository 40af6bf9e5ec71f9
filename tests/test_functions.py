import datetime as dt

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dwellkit.config import StayConfig
from dwellkit.functions import (
    daytime_seconds,
    floor_to_slot,
    hour_text,
    lat_cell,
    lon_cell,
    parse_wall_clock,
    seconds_between,
)

CFG = StayConfig()


@pytest.mark.parametrize("text, expected", [
    ("2023-11-01 08:19:59", dt.datetime(2023, 11, 1, 8, 19, 59)),
    ("  2023-11-05 09:46:22 ", dt.datetime(2023, 11, 5, 9, 46, 22)),
    ("2023-11-01 07:18:51.545", dt.datetime(2023, 11, 1, 7, 18, 51)),
    ("2023-11-07T21:20:11", None),
    ("2023/11/02 23:03:29", None),
    ("2023-11-31 25:61:00", None),
    ("2023-02-29 10:00:00", None),
    ("0000-00-00 00:00:00", None),
    ("N/A", None),
    ("", None),
    (None, None),
])
def test_parse_wall_clock(spark, text, expected):
    df = spark.createDataFrame([(text,)], "s string")
    assert df.select(parse_wall_clock(F.col("s"))).first()[0] == expected


def test_parse_is_zone_free(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.createDataFrame([("2023-03-12 02:30:00",)], "s string")
        assert df.select(parse_wall_clock(F.col("s"))).first()[0] == dt.datetime(2023, 3, 12, 2, 30)
    finally:
        spark.conf.unset("spark.sql.session.timeZone")


@pytest.mark.parametrize("ts, slot", [
    (dt.datetime(2023, 11, 1, 8, 19, 59), dt.datetime(2023, 11, 1, 8, 10)),
    (dt.datetime(2023, 11, 1, 8, 20, 0), dt.datetime(2023, 11, 1, 8, 20)),
    (dt.datetime(2023, 11, 1, 23, 59, 59, 999999), dt.datetime(2023, 11, 1, 23, 50)),
])
def test_floor_to_slot(spark, ts, slot):
    df = spark.createDataFrame([(ts,)], T.StructType([T.StructField("t", T.TimestampNTZType())]))
    assert df.select(floor_to_slot(F.col("t"))).first()[0] == slot


@pytest.mark.parametrize("lon, lat, cell", [
    (116.25, 39.875, (298, 195)),
    (116.5, 40.0, (340, 222)),
    (116.375, 39.9375, (319, 208)),
    (114.495, 38.996, (0, 0)),
    (114.49, 38.99, (-1, -1)),
    (float("nan"), 39.9, (None, 200)),
    (float("inf"), 91.0, (None, None)),
    (None, -90.0, (None, -28687)),
])
def test_grid_cell(spark, lon, lat, cell):
    df = spark.createDataFrame([(lon, lat)], "x double, y double")
    got = df.select(lon_cell(F.col("x"), CFG.lon0, CFG.dlon),
                    lat_cell(F.col("y"), CFG.lat0, CFG.dlat)).first()
    assert tuple(got) == cell


@pytest.mark.parametrize("start, end, day, night", [
    ("2023-11-01 09:00:00", "2023-11-01 17:00:00", 28800, 0),
    ("2023-11-01 06:00:00", "2023-11-01 09:00:00", 3600, 7200),
    ("2023-11-01 08:00:00", "2023-11-01 20:00:00", 43200, 0),
    ("2023-11-01 20:00:00", "2023-11-02 08:00:00", 0, 43200),
    ("2023-11-01 19:00:00", "2023-11-02 09:00:00", 7200, 43200),
    ("2023-11-01 00:00:00", "2023-11-04 00:00:00", 86400, 172800),
])
def test_day_night_split(spark, start, end, day, night):
    df = (spark.createDataFrame([(start, end)], "s string, e string")
          .select(parse_wall_clock(F.col("s")).alias("s"), parse_wall_clock(F.col("e")).alias("e"))
          .select("s", seconds_between(F.col("s"), F.col("e")).alias("d")))
    got = df.select(daytime_seconds(F.col("s"), F.col("d"), CFG.day_start_seconds,
                                    CFG.day_end_seconds, CFG.day_windows).alias("day"), "d").first()
    assert (got["day"], got["d"] - got["day"]) == (day, night)


def test_hour_text_and_seconds(spark):
    df = spark.createDataFrame([(dt.datetime(2023, 11, 5, 0, 0), dt.datetime(2023, 11, 5, 4, 0))],
                               "a timestamp_ntz, b timestamp_ntz")
    row = df.select(hour_text(F.col("a")), hour_text(F.col("b")),
                    seconds_between(F.col("a"), F.col("b"))).first()
    assert tuple(row) == ("00", "04", 14400)


def test_config_validation():
    with pytest.raises(ValueError):
        StayConfig(months=("2023-11",))
    with pytest.raises(ValueError):
        StayConfig(slot_minutes=7)
    assert StayConfig().for_months("202312").months == ("202312",)
