"""Where jobs keep durable intermediate and result data.

Lineage is cut in the cluster's shared checkpoint folder
(``spark.checkpoint.dir``), never in a machine-local temporary folder.  The
setting is read from the session; only when a session has none (a bare local
test session) is one derived from the warehouse folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def _strip(path: str) -> str:
    return path.rstrip("/")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of this session, set up if it was missing."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return _strip(current)
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = _strip(spark.conf.get("spark.sql.warehouse.dir")) + "/_checkpoints"
        if configured.startswith(("file:", "/")) and not sc.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all machines of the cluster share")
    sc.setCheckpointDir(configured)
    return _strip(sc.getCheckpointDir() or configured)


def results_root(spark: SparkSession) -> str:
    """The session's table warehouse, the default home of result tables."""
    return _strip(spark.conf.get("spark.sql.warehouse.dir")) + "/dwellkit"


def fresh_path(root: str, name: str) -> str:
    """A new, unused path under ``root`` for one run of ``name``."""
    return f"{_strip(root)}/{name}/{uuid.uuid4().hex}"


def durable(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and cut its lineage.

    Later reads see exactly the stored rows, even if executors are lost or
    the upstream plan would not reproduce them bit for bit.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def stored(df: DataFrame) -> DataFrame:
    """Like ``durable``, for loops whose tables are made from those of the turn before.

    A checkpoint keeps the size that was estimated for its plan, and a join is estimated
    as the product of its sides.  In a loop that number gets several times as many digits
    each turn, until it fills the driver.  Files read back have the size they really have.
    """
    spark = df.sparkSession
    path = fresh_path(checkpoint_root(spark), "stored")
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
