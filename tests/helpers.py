"""Small inputs built by the tests, and result comparison helpers."""

from __future__ import annotations

import collections
import datetime
import math

import duckdb
from pyspark.sql import DataFrame, SparkSession

from dwellkit.sources.schemas import SIGHTINGS_SCHEMA, USER_POIS_SCHEMA

REGION = ("011", "V0110000")

# Places of a made-up commuter: home A, work B, other C.
A = (116.25, 39.875)
B = (116.5, 40.0)
C = (116.375, 39.9375)


def sightings(spark: SparkSession, rows) -> DataFrame:
    """Sightings from (uid, 'yyyy-MM-dd HH:mm:ss', poi_id) tuples in the home region."""
    data = []
    for uid, stime, poi in rows:
        date = stime[:10].replace("-", "") if stime else None
        data.append((uid, stime, date, poi, REGION[1], REGION[0], None))
    return spark.createDataFrame(data, SIGHTINGS_SCHEMA)


def pois(spark: SparkSession, rows) -> DataFrame:
    """Places from (uid, poi_id, (lon, lat)) tuples in the home region."""
    data = [(uid, poi, xy[0], xy[1], REGION[0], REGION[1]) for uid, poi, xy in rows]
    return spark.createDataFrame(data, USER_POIS_SCHEMA)


def norm(value):
    if isinstance(value, float):
        return None if math.isnan(value) else round(value, 9)
    if isinstance(value, datetime.datetime):
        return value.replace(tzinfo=None)
    return value


def rows_of(df: DataFrame) -> collections.Counter:
    return collections.Counter(tuple(norm(v) for v in r) for r in df.collect())


def duck(folder: str, tables=("sightings", "sightings_december", "user_pois", "cities", "events")):
    con = duckdb.connect()
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def sql_rows(con, sql: str) -> tuple[list[str], collections.Counter]:
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, collections.Counter(tuple(norm(v) for v in r) for r in cur.fetchall())


def assert_same(df: DataFrame, con, sql: str) -> None:
    cols, expected = sql_rows(con, sql)
    assert df.columns == cols
    got = rows_of(df)
    assert got == expected, (
        f"only in Spark: {list((got - expected).elements())[:5]}; "
        f"only in SQL: {list((expected - got).elements())[:5]}")
