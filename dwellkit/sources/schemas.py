"""Declared schemas of the input tables and a column check for the API boundary."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import types as T

# Raw sightings as delivered: the observation time is still text.
SIGHTINGS_SCHEMA = T.StructType([
    T.StructField("uid", T.LongType()),
    T.StructField("stime", T.StringType()),
    T.StructField("date", T.StringType()),
    T.StructField("poi_id", T.LongType()),
    T.StructField("city", T.StringType()),
    T.StructField("province", T.StringType()),
    T.StructField("recv_time", T.TimestampNTZType()),
])

# Typed observations: one row per sighting with a parsed wall-clock time.
OBSERVATIONS_SCHEMA = T.StructType([
    T.StructField("uid", T.LongType()),
    T.StructField("stime", T.TimestampNTZType()),
    T.StructField("date", T.StringType()),
    T.StructField("poi_id", T.LongType()),
    T.StructField("city", T.StringType()),
    T.StructField("province", T.StringType()),
])

# Clean ingested sightings keep the arrival time as well.
CLEAN_SIGHTINGS_SCHEMA = T.StructType(
    OBSERVATIONS_SCHEMA.fields + [T.StructField("recv_time", T.TimestampNTZType())]
)

USER_POIS_SCHEMA = T.StructType([
    T.StructField("uid", T.LongType()),
    T.StructField("poi_id", T.LongType()),
    T.StructField("weighted_centroid_lon", T.DoubleType()),
    T.StructField("weighted_centroid_lat", T.DoubleType()),
    T.StructField("province", T.StringType()),
    T.StructField("city", T.StringType()),
])

CITIES_SCHEMA = T.StructType([
    T.StructField("city", T.StringType()),
    T.StructField("province", T.StringType()),
    T.StructField("city_name", T.StringType()),
    T.StructField("center_lon", T.DoubleType()),
    T.StructField("center_lat", T.DoubleType()),
])

OBSERVATION_COLUMNS = tuple(f.name for f in OBSERVATIONS_SCHEMA.fields)
POI_COLUMNS = tuple(f.name for f in USER_POIS_SCHEMA.fields)


class MissingColumnsError(ValueError):
    """An input DataFrame lacks columns the analysis needs."""


def require_columns(df: DataFrame, columns: Iterable[str], what: str) -> DataFrame:
    """Fail early, with the names, when ``df`` lacks any of ``columns``.

    Column names are matched case-insensitively, as Spark resolves them.
    """
    present = {c.lower() for c in df.columns}
    missing = [c for c in columns if c.lower() not in present]
    if missing:
        raise MissingColumnsError(f"{what} is missing required columns: {', '.join(missing)}")
    return df
