"""Near-duplicate documents: MinHash bands, Bayesian pruning, exact confirmation."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import groupby

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dwellkit.llm.hashing import mix, shingle_sets
from dwellkit.llm.skew import join_spread
from dwellkit.operators.graphs import connected_components
from dwellkit.sources.storage import durable


@dataclass(frozen=True)
class NearDuplicateConfig:
    """How documents are compared.

    Two documents are linked if ``100 * |intersection| >= percent * |union|`` of
    their sets of ``width``-word shingles.  With ``bands`` bands of ``rows``
    minimum hashes, a pair exactly at 85 % shares no band with probability
    1.2e-5 (80 %: 7e-4 with the default 24 bands, so the default uses 40: 6e-6).
    Signatures are compared ``batch`` hashes at a time, and a pair is dropped
    once the posterior chance that it is similar enough is below ``miss``.
    """

    width: int = 5
    percent: int = 80
    bands: int = 40
    rows: int = 6
    batch: int = 48
    miss: float = 1e-7
    #: Similarity above which documents are compared together, in blocks.
    grouping: float = 0.5
    block: int = 512

    @property
    def hashes(self) -> int:
        return self.bands * self.rows


def least_matches(hashes: int, batch: int, similarity: float, miss: float) -> np.ndarray:
    """Fewest equal hashes after each batch that keep a pair alive.

    With a uniform prior, ``m`` equal hashes of ``n`` give a Beta(m + 1, n - m + 1)
    posterior for the similarity; its upper tail at ``similarity`` equals
    P(Binomial(n + 1, similarity) <= m).
    """
    bounds = []
    for n in [*range(batch, hashes, batch), hashes]:
        total, m = 0.0, -1
        while m < n and total < miss:
            m += 1
            total += math.exp(math.lgamma(n + 2) - math.lgamma(m + 1) - math.lgamma(n + 2 - m)
                              + m * math.log(similarity) + (n + 1 - m) * math.log1p(-similarity))
        bounds.append(m)
    return np.array(bounds)


def alive(left: np.ndarray, right: np.ndarray, batch: int, bounds: np.ndarray) -> np.ndarray:
    """Which signature pairs survive the batch-by-batch comparison.

    Signatures hold one byte per hash, so unequal hashes look equal once in 256
    times: pairs look slightly more alike, which never prunes a similar one.
    """
    index = np.arange(len(left))
    matches = np.zeros(len(left), dtype=np.int64)
    for k, bound in enumerate(bounds):
        part = slice(k * batch, (k + 1) * batch)
        matches = matches + (left[index, part] == right[index, part]).sum(axis=1)
        keep = matches >= bound
        index, matches = index[keep], matches[keep]
    return index


def _bytes_matrix(column: pa.Array) -> np.ndarray:
    return np.stack([np.frombuffer(x, dtype=np.uint8) for x in column.to_pylist()])


def document_signatures(docs: DataFrame, id_column: str, text_column: str,
                        config: NearDuplicateConfig) -> DataFrame:
    """``(id, text_hash, n_shingles, set_hash, signature, bands)`` of each row; NULLs for an empty set."""
    rng = np.random.default_rng(7)
    factor = (rng.integers(0, 1 << 32, config.hashes, dtype=np.uint32) | np.uint32(1))[:, None]
    shift = rng.integers(0, 1 << 32, config.hashes, dtype=np.uint32)[:, None]
    powers = np.array([pow(0xA24BAED4963EE407, j + 1, 1 << 64) for j in range(config.rows)],
                      dtype=np.uint64)
    salts = mix(np.arange(1, config.bands + 1, dtype=np.uint64))

    def describe(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [(t or "").encode("utf-8", "surrogatepass").lower() for t in batch.column(1).to_pylist()]
            rows = []
            for found in shingle_sets(texts, config.width):
                if not len(found):
                    rows.append((0, None, None, None))
                    continue
                low = (found >> np.uint64(32)).astype(np.uint32)
                least = np.full(config.hashes, 0xFFFFFFFF, dtype=np.uint32)
                for at in range(0, len(low), 1024):
                    np.minimum(least, (low[at:at + 1024] * factor + shift).min(axis=1), out=least)
                bands = (least.reshape(config.bands, -1).astype(np.uint64) * powers).sum(axis=1, dtype=np.uint64)
                rows.append((len(found), xxhash.xxh3_128_digest(found.tobytes()),
                             (mix(least.astype(np.uint64)) & np.uint64(255)).astype(np.uint8).tobytes(),
                             mix(bands + salts).view(np.int64)))
            columns = list(zip(*rows, strict=True)) or [[], [], [], []]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(2), pa.array(columns[0], pa.int64()), pa.array(columns[1], pa.binary()),
                 pa.array(columns[2], pa.binary()), pa.array(columns[3], pa.list_(pa.int64()))],
                names=["id", "text_hash", "n_shingles", "set_hash", "signature", "bands"])

    return docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).cast("string").alias("text"),
                       F.xxhash64(text_column).alias("text_hash")
                       ).mapInArrow(describe, "id long, text_hash long, n_shingles long, set_hash binary, "
                                              "signature binary, bands array<long>")


def _similar_pairs(pairs: DataFrame, classes: DataFrame, similarity: float,
                   config: NearDuplicateConfig) -> DataFrame:
    """Pairs ``(a, b)`` of class ids that survive the comparison of their signatures."""
    bounds = least_matches(config.hashes, config.batch, similarity, config.miss)

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                kept = alive(_bytes_matrix(batch.column(2)), _bytes_matrix(batch.column(3)), config.batch, bounds)
                yield batch.select([0, 1]).take(pa.array(kept))

    sides = pairs.join(classes.select(F.col("id").alias("a"), F.col("signature").alias("left")), "a")
    heads = classes.select(F.col("id").alias("b"), F.col("signature").alias("right"))
    return join_spread(durable(sides), heads, "b").select("a", "b", "left", "right").mapInArrow(compare, "a long, b long")


def _dealt(rows: DataFrame, by: str, config: NearDuplicateConfig) -> DataFrame:
    """``rows`` with ``blocks``, how many blocks the rows of one value of ``by`` make, and ``own``, the row's block."""
    sizes = rows.groupBy(by).agg(F.ceil(F.count("*") / config.block).cast("int").alias("blocks"))
    return rows.join(sizes, by).withColumn("own", F.pmod(F.xxhash64("id"), "blocks").cast("int"))


def _in_block_pairs(dealt: DataFrame) -> DataFrame:
    """Each row once for every pair of blocks, ``low`` and ``high``, that its own block is in."""
    return (dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
            .withColumns({"low": F.least("own", "other"), "high": F.greatest("own", "other")}))


def _units(batches: Iterable[pa.RecordBatch]) -> Iterator[list[tuple]]:
    """Rows of two or more with the same first three columns, which follow each other."""
    rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns), strict=True))
    for _, unit in groupby(rows, key=lambda row: row[:3]):
        if len(unit := list(unit)) > 1:
            yield unit


def _pairs_batch(pairs: list[tuple[int, int]]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([p[k] for p in pairs], pa.int64()) for k in (0, 1)], names=["a", "b"])


def meeting_groups(groups: list[int], signatures: np.ndarray, batch: int, bounds: np.ndarray) -> list[tuple[int, int]]:
    """Links between groups that have members with possibly similar signatures.

    Groups that are already linked, also over others, are not compared again.
    """
    names, label = np.unique(groups, return_inverse=True)
    links = []
    for i in range(len(groups)):
        others = np.flatnonzero(label[i + 1:] != label[i]) + i + 1
        near = others[alive(np.broadcast_to(signatures[i], (len(others), signatures.shape[1])), signatures[others], batch, bounds)]
        for j in near:
            if label[i] != label[j]:
                links.append((int(groups[i]), int(groups[j])))
                label[label == label[j]] = label[i]
    return links


def _links_across(members: DataFrame, classes: DataFrame, config: NearDuplicateConfig) -> DataFrame:
    """Links ``(a, b)`` between groups that meet in a band; ``members`` has ``band, id, group``."""
    bounds = least_matches(config.hashes, config.batch, config.percent / 100, config.miss)

    def meet(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for unit in _units(batches):
            signatures = np.stack([np.frombuffer(r[4], dtype=np.uint8) for r in unit])
            yield _pairs_batch(meeting_groups([r[3] for r in unit], signatures, config.batch, bounds))

    units = _in_block_pairs(_dealt(members, "band", config).join(classes.select("id", "signature"), "id"))
    return (units.select("band", "low", "high", "group", "signature").repartition("band", "low", "high")
            .sortWithinPartitions("band", "low", "high").mapInArrow(meet, "a long, b long").distinct())


def comparison_groups(classes: DataFrame, config: NearDuplicateConfig) -> DataFrame:
    """``(id, group)``: classes that must be compared with each other share a group.

    Each class is first compared with one other, the smallest that shares a band with
    it; pairs whose signatures are at least ``grouping`` alike form the groups.  Where
    members of one band are still in different groups, their signatures are compared
    in blocks, and groups with a possibly similar pair are merged, so no banded
    candidate that could be similar is left between two groups.
    """
    rows = classes.select("id", F.explode("bands").alias("band"))
    heads = rows.groupBy("band").agg(F.min("id").alias("head"), F.count("*").alias("n")).where("n > 1")
    shared = durable(rows.join(heads.select("band", "head"), "band"))
    first = shared.groupBy(F.col("id").alias("a")).agg(F.min("head").alias("b")).where("a <> b")
    groups = durable(connected_components(_similar_pairs(first, classes, config.grouping, config)))

    placed = (shared.select("id", "band").join(groups.withColumnRenamed("node", "id"), "id", "left")
              .select("id", "band", F.coalesce("component", "id").alias("group")))
    mixed = (placed.groupBy("band").agg(F.min("group").alias("low"), F.max("group").alias("high"))
             .where("low < high").select("band"))
    merged = durable(connected_components(_links_across(durable(placed.join(mixed, "band")), classes, config)))
    members = groups.select(F.col("node").alias("id"), F.col("component").alias("group")).union(
        merged.select(F.col("node").alias("id"), F.col("node").alias("group"))).distinct()
    return (members.join(merged.withColumnRenamed("node", "group"), "group", "left")
            .select("id", F.coalesce("component", "group").alias("group")))


class _Forest:
    """Component labels of the documents of one block while links are found."""

    def __init__(self, n: int):
        self.label = np.arange(n)

    def join(self, i: int, j: int) -> None:
        a, b = self.label[i], self.label[j]
        self.label[self.label == max(a, b)] = min(a, b)


def block_links(sets: list[np.ndarray], signatures: np.ndarray, left: np.ndarray, right: np.ndarray,
                config: NearDuplicateConfig, bounds: np.ndarray) -> Iterator[tuple[int, int]]:
    """Links that connect the documents of a block as all its exact links would.

    Every document in ``left`` meets every later one in ``right``, except those
    already connected.  Sizes and signatures prune; full sets decide.
    """
    sizes = np.array([len(s) for s in sets])
    codes = np.unique(np.concatenate(sets), return_inverse=True)[1]
    at = np.concatenate(([0], np.cumsum(sizes)))
    marked = np.zeros(codes.max() + 1, dtype=bool)
    forest = _Forest(len(sets))
    for i in left:
        others = right[(right > i) & (forest.label[right] != forest.label[i])]
        small, large = np.minimum(sizes[others], sizes[i]), np.maximum(sizes[others], sizes[i])
        others = others[100 * small >= config.percent * large]
        if not len(others):
            continue
        others = others[alive(np.broadcast_to(signatures[i], (len(others), config.hashes)),
                              signatures[others], config.batch, bounds)]
        marked[codes[at[i]:at[i + 1]]] = True
        for j in others:
            if forest.label[i] != forest.label[j]:
                common = int(np.count_nonzero(marked[codes[at[j]:at[j + 1]]]))
                if 100 * common >= config.percent * (sizes[i] + sizes[j] - common):
                    forest.join(i, j)
                    yield int(i), int(j)
        marked[codes[at[i]:at[i + 1]]] = False


def _exact_links(docs: DataFrame, classes: DataFrame, groups: DataFrame, id_column: str, text_column: str,
                 config: NearDuplicateConfig) -> DataFrame:
    """Confirmed links ``(a, b)`` inside each group, enough to connect what is connected.

    A group is dealt into blocks of about ``block`` documents and every pair of
    blocks is one unit of work, so no task holds a whole group.
    """
    bounds = least_matches(config.hashes, config.batch, config.percent / 100, config.miss)
    texts = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).cast("string").alias("text"))
    wanted = texts.join(_dealt(groups, "group", config), "id").join(classes.select("id", "set_hash", "signature"), "id")

    def with_sets(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            encoded = [(t or "").encode("utf-8", "surrogatepass").lower() for t in batch.column(1).to_pylist()]
            sets = [s.tobytes() for s in shingle_sets(encoded, config.width)]
            right = [xxhash.xxh3_128_digest(s) == h for s, h in zip(sets, batch.column(2).to_pylist(), strict=True)]
            out = pa.RecordBatch.from_arrays([batch.column(0), *batch.columns[3:], pa.array(sets, pa.binary())],
                                             names=["id", "signature", "group", "blocks", "own", "found"])
            yield out.filter(pa.array(right, pa.bool_()))  # an id may be repeated with another text

    sets = (wanted.select("id", "text", "set_hash", "signature", "group", "blocks", "own")
            .mapInArrow(with_sets, "id long, signature binary, group long, blocks int, own int, found binary"))
    units = _in_block_pairs(sets).select("group", "low", "high", "own", "id", "signature", "found")

    def link(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _units(batches):
            low, high = rows[0][1], rows[0][2]
            own = np.array([r[3] for r in rows])
            sets = [np.frombuffer(r[6], dtype=np.uint64) for r in rows]
            signatures = np.stack([np.frombuffer(r[5], dtype=np.uint8) for r in rows])
            # rows are in the order of their own block; a block meets itself in its own unit
            left, right = np.flatnonzero(own == low), np.flatnonzero(own == high)
            yield _pairs_batch([(rows[i][4], rows[j][4]) for i, j in block_links(sets, signatures, left, right, config, bounds)])

    return (units.repartition("group", "low", "high").sortWithinPartitions("group", "low", "high", "own", "id")
            .mapInArrow(link, "a long, b long"))


def near_duplicate_components(docs: DataFrame, config: NearDuplicateConfig = NearDuplicateConfig(),
                              id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Group near-duplicate documents, over whole texts.

    Returns one row per input row: ``id_column``, ``n_shingles`` (size of the
    document's set), ``component_id`` (smallest id reachable over links, itself
    included), ``kept`` (the id is its component's smallest) and ``text_hash``
    (xxhash64 of the text, which tells rows with the same id apart).

    Documents with equal sets form one class, compared once, however many there
    are.  Texts that are NULL, empty or blank have an empty set and stay alone.
    Letters A to Z are compared without case.  Rows with a NULL id take the
    component of equal texts and are not kept; repeated rows of one id share
    its result.  An empty table gives an empty result; other columns are not
    read.
    """
    described = durable(document_signatures(docs, id_column, text_column, config))
    classes = durable(
        described.where("set_hash IS NOT NULL AND id IS NOT NULL").groupBy("set_hash")
        .agg(F.min("id").alias("id"), F.first("signature").alias("signature"), F.first("bands").alias("bands")))
    groups = durable(comparison_groups(classes, config))
    components = connected_components(_exact_links(docs, classes, groups, id_column, text_column, config))
    resolved = (classes.select("set_hash", "id")
                .join(components.withColumnRenamed("node", "id"), "id", "left")
                .select("set_hash", F.coalesce("component", "id").alias("component_id")))
    result = described.select("id", "text_hash", "n_shingles", "set_hash").join(resolved, "set_hash", "left")
    component = F.coalesce("component_id", "id")
    return result.select(F.col("id").alias(id_column), "n_shingles", component.alias("component_id"),
                         F.coalesce(F.col("id") == component, F.lit(False)).alias("kept"), "text_hash")


def drop_near_duplicates(docs: DataFrame, config: NearDuplicateConfig = NearDuplicateConfig(),
                         id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row of each group of near-duplicates, with all columns of ``docs``.

    The row with the group's smallest id stays, once if it is repeated.  An id
    that is repeated with another text loses only the rows whose text is a
    duplicate.  Rows with a NULL id go if a row with an id has such a text, and
    stay otherwise.  Texts without words all stay.
    """
    found = near_duplicate_components(docs, config, id_column, text_column).where("n_shingles > 0").select(
        F.col(id_column).alias("near_id"), F.col("text_hash").alias("near_hash"), "component_id", "kept")
    extra = found.where("component_id IS NOT NULL AND NOT kept").select("near_id", "near_hash")
    repeated = durable(found.where("kept").groupBy("near_id", "near_hash").count().where("count > 1").select("near_id", "near_hash"))
    rows = docs.select(F.col(id_column).cast("long").alias("id"), F.xxhash64(text_column).alias("hash"), F.struct("*").alias("doc"))
    same = F.col("id").eqNullSafe(F.col("near_id")) & (F.col("hash") == F.col("near_hash"))
    once = rows.join(repeated, same).dropDuplicates(["near_id", "near_hash"]).select("doc.*")
    return rows.join(extra.union(repeated), same, "left_anti").select("doc.*").union(once)
