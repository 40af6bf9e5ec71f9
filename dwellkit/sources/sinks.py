"""Result tables: Parquet folders partitioned by ``period``.

* ``save_result`` creates a new table and refuses an existing target.
* ``append_result`` adds rows to an existing table and keeps what is there.
* ``replace_periods`` (re)writes whole periods: a rerun or a restart after a
  failure replaces the periods it writes and leaves every other period
  untouched (dynamic partition overwrite, committed at the end of the job).
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.errors import AnalysisException

PERIOD = "period"


def with_period(df: DataFrame, period: str) -> DataFrame:
    """Add the ``period`` column as the last column."""
    return df.withColumn(PERIOD, F.lit(period).cast("string"))


def save_result(df: DataFrame, target: str, period: str) -> None:
    """Store one period of ``df`` as a new table at ``target``.

    Fails, and leaves the target as it was, if ``target`` already exists.
    """
    (with_period(df, period).write
     .mode("errorifexists")
     .partitionBy(PERIOD)
     .parquet(target))


def _existing_schema(spark: SparkSession, target: str) -> T.StructType:
    try:
        return spark.read.parquet(target).schema
    except AnalysisException as exc:
        raise FileNotFoundError(f"result table {target} does not exist") from exc


def append_result(df: DataFrame, target: str, period: str) -> None:
    """Append one period of ``df`` to the existing table at ``target``.

    Rows are matched to the table's columns by name; rows already stored,
    including repeated ones, are kept as they are.
    """
    spark = df.sparkSession
    schema = _existing_schema(spark, target)
    rows = with_period(df, period)
    missing = [f.name for f in schema.fields if f.name not in rows.columns]
    if missing:
        raise ValueError(f"rows lack columns of {target}: {', '.join(missing)}")
    (rows.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])
     .write.mode("append").partitionBy(PERIOD).parquet(target))


def replace_periods(df: DataFrame, target: str, periods: Iterable[str] | None = None) -> None:
    """Write ``df`` (which carries ``period``) replacing exactly its periods.

    Idempotent: running the same job again, or restarting it after a stop,
    leaves each period complete once.  With ``periods`` these are replaced even
    if ``df`` has no rows for them; without, only periods that have rows are.
    """
    if periods is not None:
        for period in periods:
            (df.filter(F.col(PERIOD) == period).drop(PERIOD)
             .write.mode("overwrite").parquet(f"{target.rstrip('/')}/{PERIOD}={period}"))
        return
    (df.write
     .mode("overwrite")
     .option("partitionOverwriteMode", "dynamic")
     .partitionBy(PERIOD)
     .parquet(target))


def read_result(spark: SparkSession, target: str, schema: T.StructType | None = None,
                periods: list[str] | None = None) -> DataFrame:
    """Read a result table back, keeping ``period`` as text.

    With ``schema`` (which must end in ``period``) no inference happens; the
    optional ``periods`` filter prunes partitions.
    """
    reader = spark.read.option("basePath", target)
    if schema is not None:
        reader = reader.schema(schema)
    else:
        reader = reader.option("recursiveFileLookup", "false")
    df = reader.parquet(target)
    if schema is None:
        df = df.withColumn(PERIOD, F.col(PERIOD).cast("string"))
    if periods is not None:
        df = df.filter(F.col(PERIOD).isin(list(periods)))
    return df


def result_schema(df: DataFrame) -> T.StructType:
    """Schema of ``df`` once stored with a ``period`` column."""
    return T.StructType(
        [f for f in df.schema.fields if f.name != PERIOD]
        + [T.StructField(PERIOD, T.StringType())]
    )
