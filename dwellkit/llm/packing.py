"""Best-fit packing of tokenised documents into fixed-length training sequences."""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dwellkit.llm.vocabulary import text_encoder, vocabulary_path
from dwellkit.sources.storage import durable

@dataclass(frozen=True)
class PackingConfig:
    """Sequence length, the tokenizer file and the grouping of lengths.

    ``vocabulary`` is a path, or a file name in the folder that the environment
    variable TOKENIZER_DIR names on each executor.  Lengths above
    ``small`` are large: they are dealt into ``groups`` groups of equal
    cardinality, whose lengths count as their largest while sequences are
    composed.
    """

    capacity: int = 2048
    end_id: int = 0
    vocabulary: str = "byte_bpe_50k.json"
    groups: int = 2048
    small: int = 682


def document_ids(text: str | None, config: PackingConfig) -> np.ndarray:
    """Token ids of a text, then the end id."""
    ids = text_encoder(vocabulary_path(config.vocabulary))(text or "")
    return np.append(ids, np.uint32(config.end_id)).astype("<u4")


def piece_starts(length: int, capacity: int) -> list[int]:
    """Where a document's pieces start: all but the first are full."""
    first = length if length <= capacity else length % capacity
    return [0, *range(first, length, capacity)] if first else [*range(0, length, capacity)]


def length_groups(counts: dict[int, int], groups: int) -> list[tuple[int, list[list[int]]]]:
    """Deal lengths, longest first, into groups of equal cardinality.

    Returns ``(rounded length, [[length, count], ...])`` per group.
    """
    quota = max(1, -(-sum(counts.values()) // groups))
    out: list[tuple[int, list[list[int]]]] = []
    room = 0
    for length in sorted(counts, reverse=True):
        left = counts[length]
        while left:
            if not room:
                out.append((length, []))
                room = quota
            take = min(left, room)
            out[-1][1].append([length, take])
            left, room = left - take, room - take
    return out


def fullest_configuration(first: int, sizes: list[int], left: list[int], capacity: int) -> Counter:
    """Groups whose rounded lengths, with the first group's, fill a sequence best.

    ``sizes`` fall, so of equally full configurations the one of longer
    documents is found first, which leaves the flexible short ones.
    """
    room = capacity - sizes[first]
    by: dict[int, tuple[int, int, int]] = {0: (-1, 0, 0)}  # filled -> (group, copies, filled before)
    reached = [0]
    for g in range(first, len(sizes)):
        copies = left[g] - (g == first)
        if sizes[g] > room or copies < 1:
            continue
        new = []
        for at in reached:
            for k in range(1, min(copies, (room - at) // sizes[g]) + 1):
                if (to := at + k * sizes[g]) not in by:
                    by[to] = (g, k, at)
                    new.append(to)
        reached += new
        if room in by:
            break
    chosen = Counter({first: 1})
    at = max(by)
    while at:
        g, copies, at = by[at]
        chosen[g] += copies
    return chosen


class SequencePlan:
    """Placement of every document rank of every length.

    ``slots`` rows are ``(length, first rank, count, first sequence, offset)``:
    documents of one length with consecutive ranks lie at one offset of
    consecutive sequences.  The plan's size depends on the capacity and the
    number of groups, not on the number of documents.
    """

    def __init__(self, counts: dict[int, int], config: PackingConfig):
        self.capacity = config.capacity
        self.slots: list[tuple[int, int, int, int, int]] = []
        self.sequences = 0
        self._rank: dict[int, int] = defaultdict(int)
        self._open: dict[int, list[tuple[int, int]]] = defaultdict(list)  # free room -> (first sequence, count)
        self._rooms: list[int] = []
        self._place_large(length_groups({k: n for k, n in counts.items() if k > config.small}, config.groups))
        for length in sorted((k for k in counts if k <= config.small), reverse=True):
            self._best_fit(length, counts[length])

    def _slot(self, length: int, count: int, sequence: int, offset: int) -> None:
        self.slots.append((length, self._rank[length], count, sequence, offset))
        self._rank[length] += count

    def _leave(self, room: int, sequence: int, count: int) -> None:
        if room and count:
            if not self._open[room]:
                insort(self._rooms, room)
            self._open[room].append((sequence, count))

    def _place_large(self, groups: list[tuple[int, list[list[int]]]]) -> None:
        sizes, left = [g[0] for g in groups], [sum(n for _, n in g[1]) for g in groups]
        for first in range(len(groups)):
            while left[first]:
                chosen = fullest_configuration(first, sizes, left, self.capacity)
                times = min(left[g] // n for g, n in chosen.items())
                for g, n in chosen.items():
                    left[g] -= n * times
                self._substitute([groups[g][1] for g, n in chosen.items() for _ in range(n)], times)

    def _substitute(self, members: list[list[list[int]]], times: int) -> None:
        """Put actual documents, longest first, into ``times`` sequences of one configuration."""
        taken = []
        for segments in members:
            own, need = [], times
            while need:
                length, count = segments[0]
                take = min(count, need)
                own.append((length, take))
                need -= take
                segments[0][1] -= take
                if not segments[0][1]:
                    segments.pop(0)
            taken.append(own)
        while times:
            same = min(own[0][1] for own in taken)
            offset = 0
            for own in taken:
                length, count = own[0]
                self._slot(length, same, self.sequences, offset)
                offset += length
                own[0] = (length, count - same)
                if count == same:
                    own.pop(0)
            self._leave(self.capacity - offset, self.sequences, same)
            self.sequences += same
            times -= same

    def _best_fit(self, length: int, count: int) -> None:
        while count:
            at = bisect_left(self._rooms, length)
            if at == len(self._rooms):
                each = min(count, self.capacity // length)
                new = count // each
                for k in range(each):
                    self._slot(length, new, self.sequences, k * length)
                self._leave(self.capacity - each * length, self.sequences, new)
                self.sequences += new
                count -= new * each
                continue
            room = self._rooms[at]
            sequence, free = self._open[room].pop()
            if not self._open[room]:
                self._rooms.pop(at)
            use = min(free, count)
            self._slot(length, use, sequence, self.capacity - room)
            self._leave(room, sequence + use, free - use)
            self._leave(room - length, sequence, use)
            count -= use


def document_pieces(docs: DataFrame, config: PackingConfig, id_column: str, text_column: str) -> DataFrame:
    """Pieces of each document: ``id, piece, start, length, ids_crc32`` and a rank.

    ``part`` and ``place`` number the pieces of one length within a task.
    """
    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId()
        seen: dict[int, int] = defaultdict(int)
        for batch in batches:
            rows = []
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                ids = document_ids(text.as_py(), config)
                starts = piece_starts(len(ids), config.capacity)
                for piece, (lo, hi) in enumerate(zip(starts, [*starts[1:], len(ids)], strict=True)):
                    rows.append((doc, piece, lo, hi - lo, zlib.crc32(ids[lo:hi].tobytes()), part, seen[hi - lo]))
                    seen[hi - lo] += 1
            if rows:
                kinds = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int64())
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)],
                    names=["id", "piece", "start", "length", "ids_crc32", "part", "place"])

    return docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).cast("string").alias("text")
                       ).mapInArrow(cut, "id long, piece int, start long, length long, ids_crc32 long, part int, place long")


def pack_documents(docs: DataFrame, config: PackingConfig = PackingConfig(),
                   id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Pack whole documents into as few sequences of ``capacity`` tokens as possible.

    Each document is its token ids and the end id.  Only documents longer than a
    sequence are cut, into full pieces after a shorter first one.  Returns one
    row per piece: id, ``piece``, ``start`` (ids of the document before it),
    ``length``, ``ids_crc32`` (checksum of its ids as little-endian 32-bit
    integers), ``sequence_id`` and ``offset``; a sequence's pieces lie without
    gaps from offset 0.

    Large lengths are rounded up within groups of equal cardinality, sequences
    are composed from these few lengths, actual documents take the places, and
    small ones go where they fit best.  Only the number of documents per length
    (at most ``capacity`` rows) reaches the driver.  A NULL or empty text is its
    end id alone; repeated rows are packed each; an empty table gives no rows.
    """
    pieces = durable(document_pieces(docs, config, id_column, text_column))
    by_part = pieces.groupBy("length", "part").count()
    counts = {r["length"]: r["n"] for r in by_part.groupBy("length").agg(F.sum("count").alias("n")).collect()}
    slots = np.array(sorted(SequencePlan(counts, config).slots), dtype=np.int64).reshape(-1, 5)
    before = F.sum("count").over(Window.partitionBy("length").orderBy("part")) - F.col("count")
    ranked = (pieces.join(by_part.select("length", "part", before.alias("before")), ["length", "part"])
              .select("id", "piece", "start", "length", "ids_crc32", (F.col("before") + F.col("place")).alias("rank")))

    def place(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys = (slots[:, 0] << 48) + slots[:, 1]
        for batch in batches:
            length, rank = (np.asarray(batch.column(k)) for k in (3, 5))
            slot = slots[np.searchsorted(keys, (length << 48) + rank, side="right") - 1]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:5], pa.array(slot[:, 3] + rank - slot[:, 1]), pa.array(slot[:, 4])],
                names=["id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"])

    return (ranked.mapInArrow(place, "id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long")
            .withColumnRenamed("id", id_column))
