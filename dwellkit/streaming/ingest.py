"""Continuous ingest of sightings as they arrive.

Every micro-batch is stored as one delivery: its valid rows, and its invalid rows
with their reasons.  Rows may arrive in any
order and however late; none is dropped for its age.  A batch that Spark repeats
after a stop has the same number and replaces its own rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from dwellkit.sources.ingest import ingest_sightings
from dwellkit.sources.schemas import SIGHTINGS_SCHEMA


def sighting_stream(spark: SparkSession, source: str, files_per_batch: int | None = None) -> DataFrame:
    """Sightings arriving as Parquet files under ``source`` (a folder or a glob)."""
    reader = spark.readStream.schema(SIGHTINGS_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source)


def start_ingest(stream: DataFrame, clean_target: str, quarantine_target: str, checkpoint: str,
                 available_now: bool = True) -> StreamingQuery:
    """Start the ingest of a sighting stream; both tables are those of :func:`ingest_sightings`."""
    def store(batch: DataFrame, number: int) -> None:
        ingest_sightings(batch, clean_target, quarantine_target, f"batch-{number:012d}")

    writer = stream.writeStream.foreachBatch(store).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer).start()
