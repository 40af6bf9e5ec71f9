"""Quality classifier: regularised quadratic discriminant over document statistics."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dwellkit.llm.hashing import Buffer, in_chunks
from dwellkit.sources.storage import durable

STATISTICS = ("words", "word_length", "distinct_words", "repeats", "single_signs", "upper", "digits",
              "stops", "signs", "line_words")
_BYTES = np.arange(256)
_UPPER = (_BYTES >= 65) & (_BYTES <= 90)
_DIGIT = (_BYTES >= 48) & (_BYTES <= 57)
_STOP = np.isin(_BYTES, list(b".,;:?"))
_SIGN = np.isin(_BYTES, list(b"#*$%&|<>!=+~^_\\{}[]@/"))
_BREAK = _BYTES == 10


def _share(part: np.ndarray, whole: np.ndarray) -> np.ndarray:
    """Smoothed log-odds of a share, which spreads shares near 0 and 1."""
    return np.log((part + 0.5) / (np.maximum(whole - part, 0) + 0.5 + 0.01 * whole))


def document_statistics(texts: list[bytes]) -> np.ndarray:
    """One row of transformed :data:`STATISTICS` per text; all are defined for empty texts."""
    buffer = Buffer(texts)
    words = buffer.words()
    n = np.diff(buffer.first_word)
    doc = np.repeat(np.arange(len(texts)), n)
    sizes = np.fromiter((len(t) for t in texts), dtype=np.int64, count=len(texts))
    ends = 1 + np.cumsum(sizes + 1)
    starts = ends - sizes - 1

    def count(table: np.ndarray) -> np.ndarray:
        total = np.concatenate(([0], np.cumsum(table[buffer.data])))
        return total[ends - 1] - total[starts]

    def per_doc(flags: np.ndarray) -> np.ndarray:
        return np.bincount(doc, weights=flags, minlength=len(texts))

    order = np.lexsort((words, doc))
    new = np.ones(len(words), dtype=bool)
    new[1:] = (words[order][1:] != words[order][:-1]) | (doc[order][1:] != doc[order][:-1])
    repeated = np.zeros(len(words), dtype=bool)
    repeated[1:] = (words[1:] == words[:-1]) & (doc[1:] == doc[:-1])
    length = buffer.ends - buffer.starts
    letters = per_doc(length)
    signs = (length == 1) & _SIGN[buffer.data[buffer.starts]]
    return np.stack([
        np.log1p(n), np.log1p(letters / np.maximum(n, 1)),
        np.log((np.bincount(doc[order], weights=new, minlength=len(texts)) + 1) / (n ** 0.8 + 1)),
        _share(per_doc(repeated), n), _share(per_doc(signs), n), _share(count(_UPPER), letters),
        _share(count(_DIGIT), letters), _share(count(_STOP), letters), _share(count(_SIGN), letters),
        np.log((n + 1) / (count(_BREAK) + 1))], axis=1)


@dataclass(frozen=True)
class QuadraticDiscriminant:
    """Two normal densities with shrunken covariances; Cholesky factors are kept."""

    means: np.ndarray
    factors: np.ndarray
    offsets: np.ndarray

    @classmethod
    def fit(cls, counts: np.ndarray, sums: np.ndarray, products: np.ndarray,
            pooled: float = 0.1, diagonal: float = 0.05) -> QuadraticDiscriminant:
        """From each class's row count, sums and sums of products.

        A class covariance gives ``pooled`` of its weight (more when it has few
        rows) to the common one and ``diagonal`` to the common variances.
        """
        size = sums.shape[1]
        all_rows = max(1.0, counts.sum())
        common_mean = sums.sum(axis=0) / all_rows
        means = (sums + common_mean) / (counts + 1)[:, None]
        scatter = products - counts[:, None, None] * np.einsum("ki,kj->kij", *[sums / np.maximum(counts, 1)[:, None]] * 2)
        common = scatter.sum(axis=0) / all_rows + 1e-3 * np.eye(size)
        factors, offsets = [], []
        for n, own in zip(counts, scatter, strict=True):
            share = max(pooled, size / (size + n))
            own = (1 - share) * own / max(n, 1.0) + share * common
            own = (1 - diagonal) * own + diagonal * np.diag(np.diag(common))
            factors.append(np.linalg.cholesky(own))
            offsets.append(np.log((n + 1) / (all_rows + 2)) - np.log(np.diag(factors[-1])).sum())
        return cls(means, np.array(factors), np.array(offsets))

    def log_odds(self, x: np.ndarray) -> np.ndarray:
        """Log-density difference of the two classes, from Mahalanobis distances."""
        density = [offset - 0.5 * (np.linalg.solve(factor, (x - mean).T) ** 2).sum(axis=0)
                   for mean, factor, offset in zip(self.means, self.factors, self.offsets, strict=True)]
        return density[1] - density[0]


def fit_quality(statistics: DataFrame, labels: DataFrame, usable: Column, id_column: str = "doc_id",
                label_column: str = "quality") -> QuadraticDiscriminant:
    """Fit on all usable labelled rows; Spark sums them, only the sums reach the driver."""
    size = len(STATISTICS)
    known = (labels.where(usable).where(F.col(label_column).isin(0, 1))
             .groupBy(F.col(id_column).cast("long").alias("id")).agg(F.max(label_column).alias("label")))
    x = [F.col("statistics")[i] for i in range(size)]
    sums = (statistics.join(known, "id").groupBy("label").agg(
        F.count("*"), *[F.sum(c) for c in x], *[F.sum(x[i] * x[j]) for i in range(size) for j in range(i + 1)]).collect())
    counts, totals, products = np.zeros(2), np.zeros((2, size)), np.zeros((2, size, size))
    lower = np.tril_indices(size)
    for row in sums:
        k = int(row[0])
        counts[k], totals[k] = row[1], row[2:2 + size]
        products[k][lower] = row[2 + size:]
        products[k].T[lower] = row[2 + size:]
    return QuadraticDiscriminant.fit(counts, totals, products)


def score_quality(docs: DataFrame, labels: DataFrame, usable: Column, threshold: float = 0.7,
                  id_column: str = "doc_id", text_column: str = "text", label_column: str = "quality") -> DataFrame:
    """Score every whole text: id, ``score`` (0 to 1, higher: better) and ``predicted`` (0 or 1).

    ``usable`` is a condition on the label table that says which labels may be
    learned from.  Only the text enters a score.  NULL and empty texts score by
    their (zero) statistics, repeated rows alike; an id with both labels counts
    as 1; without any usable label every score is 0.5.
    """
    def describe(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                texts = ((t.as_py() or "").encode("utf-8", "surrogatepass") for t in batch.column(1))
                found = np.concatenate([document_statistics(chunk) for chunk in in_chunks(texts)])
                yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(list(found), pa.list_(pa.float64()))],
                                                 names=["id", "statistics"])

    statistics = durable(
        docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).cast("string").alias("text"))
        .mapInArrow(describe, "id long, statistics array<double>"))
    model = fit_quality(statistics, labels, usable, id_column, label_column)

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = batch.column(1).flatten().to_numpy(zero_copy_only=False).reshape(-1, len(STATISTICS))
            value = 0.5 + 0.5 * np.tanh(0.5 * model.log_odds(x))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(value), pa.array((value >= threshold).astype(np.int32))],
                                             names=["id", "score", "predicted"])

    return statistics.mapInArrow(score, "id long, score double, predicted int").withColumnRenamed("id", id_column)
