"""Readers for the input tables.

Inputs are read with their declared schema (no inference) and typed on
entry: the observation time becomes a zone-less timestamp, every other
column is passed through unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dwellkit.functions.clock import parse_wall_clock
from dwellkit.sources.schemas import (
    CITIES_SCHEMA,
    OBSERVATION_COLUMNS,
    POI_COLUMNS,
    SIGHTINGS_SCHEMA,
    USER_POIS_SCHEMA,
    require_columns,
)


def read_sightings(spark: SparkSession, path: str) -> DataFrame:
    """Raw sightings (Parquet) with the declared schema."""
    return spark.read.schema(SIGHTINGS_SCHEMA).parquet(path)


def read_user_pois(spark: SparkSession, path: str) -> DataFrame:
    """Place coordinates of each user (Parquet) with the declared schema."""
    return spark.read.schema(USER_POIS_SCHEMA).parquet(path)


def read_cities(spark: SparkSession, path: str) -> DataFrame:
    """The list of known region codes (Parquet) with the declared schema."""
    return spark.read.schema(CITIES_SCHEMA).parquet(path)


def typed_observations(sightings: DataFrame) -> DataFrame:
    """Type raw sightings as observations.

    ``stime`` text is parsed to ``timestamp_ntz`` (unparseable text gives
    NULL; a column that is already a timestamp is kept).  ``uid``, ``date``,
    ``poi_id``, ``city`` and ``province`` are copied unchanged; extra columns
    such as ``recv_time`` are dropped.  No row is removed.
    """
    require_columns(sightings, OBSERVATION_COLUMNS, "sightings")
    stime_type = sightings.schema["stime"].dataType
    if isinstance(stime_type, T.TimestampNTZType):
        stime = F.col("stime")
    elif isinstance(stime_type, (T.TimestampType, T.DateType)):
        stime = F.col("stime").cast("timestamp_ntz")
    else:
        stime = parse_wall_clock(F.col("stime"))
    return sightings.select(
        "uid", stime.alias("stime"), "date", "poi_id", "city", "province"
    )


def read_source(spark: SparkSession, path: str) -> DataFrame:
    """Read raw sightings from ``path`` and type them as observations."""
    return typed_observations(read_sightings(spark, path))


def place_table(pois: DataFrame) -> DataFrame:
    """Check and narrow a place-coordinate table to the columns the analysis reads."""
    require_columns(pois, POI_COLUMNS, "user_pois")
    return pois.select(*POI_COLUMNS)
