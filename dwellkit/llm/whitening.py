"""Embedding whitening with distributed block matrices."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.ml.functions import array_to_vector
from pyspark.mllib.linalg import Matrices
from pyspark.mllib.linalg.distributed import BlockMatrix, IndexedRowMatrix
from pyspark.mllib.util import MLUtils
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dwellkit.llm.skew import join_spread
from dwellkit.sources.storage import durable

RESULT = "component int, n long, deviation decimal(38,0), whitened double, explained double, identity_error double"


@dataclass(frozen=True)
class WhiteningConfig:
    """``levels`` whole numbers per unit of an entry, components to keep, and the block sizes.

    Components with less than ``least`` of the greatest variance are left out.  One task
    multiplies up to ``blocks_together`` blocks of ``rows_per_block`` rows.
    """

    levels: int = 256
    components: int = 4
    least: float = 1e-12
    rows_per_block: int = 1024
    blocks_together: int = 16


def whole_vectors(embeddings: DataFrame, id_column: str, vector_column: str, levels: int) -> DataFrame:
    """``id, x, key`` of the usable rows: entries as whole numbers, and the vector's digest."""
    entries = F.col(vector_column).cast("array<double>")
    usable = F.forall(entries, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    rows = embeddings.where(usable).select(F.col(id_column).alias("id"), F.transform(entries, lambda c: F.floor(c * levels)).alias("x"))
    return rows.withColumn("key", F.unhex(F.md5(F.array_join(F.col("x").cast("array<string>"), ","))))


def numbered(rows: DataFrame) -> DataFrame:
    """Stored ``rows`` with ``index`` from 0 without gaps."""
    stored = durable(rows.withColumn("_at", F.monotonically_increasing_id()))
    part = F.shiftright("_at", 33)
    sizes = stored.groupBy(part.alias("part")).count().orderBy("part").collect()  # one row per partition
    before = np.concatenate(([0], np.cumsum([r["count"] for r in sizes]))).tolist()
    offsets = stored.sparkSession.createDataFrame([(r["part"], int(k)) for r, k in zip(sizes, before, strict=False)],
                                                  "part long, before long")
    place = F.col("before") + F.col("_at").bitwiseAND((1 << 33) - 1)
    return (stored.join(F.broadcast(offsets), part == F.col("part")).withColumn("index", place)
            .drop("_at", "part", "before"))


def _dot(left: Column, right: Column) -> Column:
    return F.aggregate(F.zip_with(left, right, lambda a, b: a * b), F.lit(0).cast("long"), lambda total, p: total + p)


def scatter_matrix(blocks: BlockMatrix, splits: int) -> np.ndarray:
    """The matrix transposed times itself, summed from ``splits`` parts of its rows.

    PySpark's own ``multiply`` has no argument for the parts and would send all rows to one task.
    """
    turned = blocks.transpose()
    product = turned._java_matrix_wrapper.call("multiply", blocks._java_matrix_wrapper._java_model, splits)
    return BlockMatrix(product, turned.rowsPerBlock, blocks.colsPerBlock).toLocalMatrix().toArray()


def whiten(embeddings: DataFrame, config: WhiteningConfig = WhiteningConfig(),
           id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """Whitened coordinates of every row on the main components of all distinct vectors.

    Entries become whole numbers (``floor(levels * entry)``), so equal vectors are found
    exactly and count once in the mean and the covariance, however often they are stored.
    Returns one row per row and component: id, ``component`` (from 1, by falling variance),
    ``n`` (distinct vectors), ``deviation`` (squared distance of n times the vector from
    the sum of all, exact), ``whitened``, ``explained`` (share of all variance) and
    ``identity_error`` (how far the whitened covariance is from the identity).

    Rows are left out whose vector is NULL, empty, holds a NULL, NaN or infinite entry, or
    has another length than most vectors (on a tie, the shorter length counts).  Repeated rows and ids
    are kept.  Components without variance are left out, so a single distinct vector or
    an empty table gives no rows.  Other columns are not read.
    """
    spark = embeddings.sparkSession
    rows = whole_vectors(embeddings, id_column, vector_column, config.levels)
    empty = spark.createDataFrame([], f"{id_column} {embeddings.schema[id_column].dataType.simpleString()}, {RESULT}")
    distinct = numbered(rows.select("x", "key").distinct())
    usual = distinct.where(F.size("x") > 0).groupBy(F.size("x").alias("d")).count().orderBy(F.desc("count"), "d").first()
    if usual is None:
        return empty
    d = usual["d"]
    if usual["count"] < distinct.count():
        distinct = numbered(distinct.where(F.size("x") == d).drop("index"))
    n, *sums = distinct.agg(F.count("*"), *[F.sum(F.col("x")[k]) for k in range(d)]).first()

    means = F.array(*[F.lit(s / n) for s in sums])
    centred = distinct.select("index", array_to_vector(F.zip_with("x", means, lambda v, m: v - m)).alias("vector"))
    blocks = IndexedRowMatrix(MLUtils.convertVectorColumnsFromML(centred, "vector"), n, d).toBlockMatrix(config.rows_per_block, d)
    covariance = scatter_matrix(blocks, -(-blocks.numRowBlocks // config.blocks_together)) / n
    variance, vectors = np.linalg.eigh(covariance)
    order = np.argsort(-variance)[:config.components]
    order = order[variance[order] > config.least * max(variance.max(), 0)]
    k = len(order)
    if not k:
        return empty

    whitening = vectors[:, order] / np.sqrt(variance[order])
    local = spark.sparkContext.parallelize([((0, 0), Matrices.dense(d, k, whitening.ravel(order="F").tolist()))], 1)
    projected = blocks.multiply(BlockMatrix(local, d, k, d, k)).toIndexedRowMatrix().rows
    scores = durable(projected.map(lambda r: (r.index, r.vector.toArray().tolist())).toDF("index long, scores array<double>"))
    pairs = [(i, j) for i in range(k) for j in range(i, k)]
    found = scores.agg(*[F.covar_pop(F.col("scores")[i], F.col("scores")[j]) for i, j in pairs]).first()
    error = max(abs(c - (i == j)) for c, (i, j) in zip(found, pairs, strict=True))

    big = "decimal(38,0)"
    squares, crossed = _dot(F.col("x"), F.col("x")), _dot(F.col("x"), F.array(*[F.lit(s) for s in sums]))
    deviation = ((squares * n).cast(big) * F.lit(n) - (crossed * 2).cast(big) * F.lit(n) + F.lit(sum(s * s for s in sums)).cast(big)).cast(big)
    shares = F.array(*[F.lit(float(variance[c] / np.trace(covariance))) for c in order])
    lookup = durable(distinct.select("index", "key", deviation.alias("deviation")).join(scores, "index").drop("index"))
    return (join_spread(durable(rows.where(F.size("x") == d).select("id", "key")), lookup, "key")
            .select("id", "deviation", F.posexplode("scores").alias("at", "whitened"))
            .select(F.col("id").alias(id_column), (F.col("at") + 1).cast("int").alias("component"), F.lit(n).cast("long").alias("n"),
                    "deviation", "whitened", shares[F.col("at")].alias("explained"), F.lit(float(error)).alias("identity_error")))
