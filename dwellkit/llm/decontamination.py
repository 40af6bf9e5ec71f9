"""Find passages of test questions and answers in documents."""

from __future__ import annotations

import uuid
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import reduce

import ahocorasick
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dwellkit.sources.storage import durable

#: Bytes of words: digits, letters (A to Z become a to z) and everything beyond ASCII.
NORMAL = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b > 127 else 32
               for b in range(256))
_FIRST_CODE = 0xE000


def normal_words(text: str | None) -> list[bytes]:
    """Lower-case words of a text: runs of letters, digits and non-ASCII characters."""
    return (text or "").encode("utf-8", "surrogatepass").translate(NORMAL).split()


def word_offsets(text: str) -> list[tuple[int, int]]:
    """Character offsets of each of :func:`normal_words` in the original text."""
    spans, at, inside = [], 0, False
    for i, c in enumerate(text):
        word = ord(c) > 127 or NORMAL[ord(c)] != 32
        if word and not inside:
            at = i
        elif inside and not word:
            spans.append((at, i))
        inside = word
    return [*spans, (at, len(text))] if inside else spans


class PassageFinder:
    """One Aho-Corasick automaton over the word windows of all items.

    Every distinct benchmark word is one character, so the automaton moves once
    per word of a document, and a word that no item has resets it.
    """

    def __init__(self, items: Iterable[tuple[int, str | None]], window: int):
        self.codes: dict[bytes, str] = {}
        owners: dict[str, set[int]] = defaultdict(set)
        for item, text in items:
            coded = "".join(self.codes.setdefault(w, chr(_FIRST_CODE + len(self.codes))) for w in normal_words(text))
            for at in range(max(1, len(coded) - window + 1) if coded else 0):
                owners[coded[at:at + window]].add(item)
        self.automaton = ahocorasick.Automaton()
        for key, found in owners.items():
            self.automaton.add_word(key, (len(key), tuple(found)))
        if owners:
            self.automaton.make_automaton()
        self.empty = not owners

    def find(self, words: list[bytes]) -> tuple[list[tuple[int, int]], set[int]]:
        """Merged word ranges inside occurrences, and the items that occur."""
        ranges: list[tuple[int, int]] = []
        items: set[int] = set()
        if self.empty:
            return ranges, items
        get = self.codes.get
        for last, (length, found) in self.automaton.iter("".join([get(w, "\0") for w in words])):
            lo = last + 1 - length
            items.update(found)
            while ranges and ranges[-1][1] >= lo:
                lo = min(lo, ranges.pop()[0])
            ranges.append((lo, last + 1))
        return ranges, items


def in_parts(items: Iterable[tuple[int, str | None]], window: int, max_words: int) -> Iterator[list[tuple[int, str]]]:
    """Items in parts of about ``max_words`` words, one part at least.

    A longer item continues in the next part, where its last ``window - 1`` words
    are repeated, so that no window is lost.
    """
    part, room, parts = [], max_words, 0
    for item, text in items:
        words, at = normal_words(text), 0
        while at == 0 or at + window <= len(words):
            piece = words[at:at + max(room, window)]
            part.append((item, b" ".join(piece).decode("utf-8", "surrogatepass")))
            at += max(len(piece) - window + 1, 1)
            room -= len(piece)
            if room <= 0:
                yield part
                part, room, parts = [], max_words, parts + 1
    if part or not parts:
        yield part


@dataclass(frozen=True)
class _Part:
    """Benchmark items that one automaton searches for.

    Only their texts are broadcast, far smaller than the automaton.  Each Python worker
    builds it and keeps it for its next tasks, until one of another part comes.
    """

    key: str
    items: Broadcast
    window: int

    def finder(self) -> PassageFinder:
        if self.key not in _BUILT:
            _BUILT.clear()
            _BUILT[self.key] = PassageFinder(self.items.value, self.window)
        return _BUILT[self.key]


_BUILT: dict[str, PassageFinder] = {}


def _send_parts(benchmark: DataFrame, window: int, item_column: str, text_column: str, max_words: int) -> list[_Part]:
    """Broadcast the items of a benchmark in parts."""
    items = benchmark.select(F.col(item_column).cast("long").alias("item"), F.col(text_column).cast("string").alias("said")
                             ).where("item IS NOT NULL")
    return [_Part(uuid.uuid4().hex, benchmark.sparkSession.sparkContext.broadcast(part), window)
            for part in in_parts(map(tuple, items.toLocalIterator()), window, max_words)]


def _merged(ranges: Iterable[tuple[int, int, int, int]]) -> list[tuple[int, int, int, int]]:
    """Join ranges (first and last word, first and last character) that overlap or touch."""
    out: list[tuple[int, int, int, int]] = []
    for lo, hi, start, end in sorted(ranges):
        if out and out[-1][1] >= lo:
            before = out.pop()
            lo, hi, start, end = before[0], max(hi, before[1]), before[2], max(end, before[3])
        out.append((lo, hi, start, end))
    return out


_RANGE = "struct<lo: int, hi: int, start: int, end: int>"


def _scan(docs: DataFrame, part: _Part) -> DataFrame:
    """``row, id, n_words, items, ranges`` of every row of ``row, id, text`` for one part of the benchmark."""
    kind = pa.struct([(name, pa.int32()) for name in ("lo", "hi", "start", "end")])

    def scan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        passages = part.finder()
        for batch in batches:
            n_words, found, places = [], [], []
            for text in batch.column(2):
                text = text.as_py()
                words = normal_words(text)
                ranges, items = passages.find(words)
                n_words.append(len(words))
                found.append(sorted(items))
                at = word_offsets(text) if ranges else []
                places.append([{"lo": lo, "hi": hi, "start": at[lo][0], "end": at[hi - 1][1]} for lo, hi in ranges])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(n_words, pa.int64()), pa.array(found, pa.list_(pa.int64())),
                 pa.array(places, pa.list_(kind))], names=["row", "id", "n_words", "items", "ranges"])

    return docs.mapInArrow(scan, f"row long, id long, n_words long, items array<long>, ranges array<{_RANGE}>")


def _merge_ranges(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        at = batch.schema.get_field_index("ranges")
        ranges = [[dict(zip(("lo", "hi", "start", "end"), r)) for r in _merged(tuple(r.values()) for r in found)]
                  for found in batch.column(at).to_pylist()]
        yield batch.set_column(at, "ranges", pa.array(ranges, batch.column(at).type))


def benchmark_hits(docs: DataFrame, benchmark: DataFrame, window: int = 10, id_column: str = "doc_id",
                   text_column: str = "text", item_column: str = "item_id", item_text_column: str = "text",
                   max_words: int = 200_000) -> DataFrame:
    """Mark benchmark passages in whole documents.

    A passage is ``window`` consecutive words of an item; an item with fewer
    words is one passage.  Returns one row per document: id, ``n_words``,
    ``n_hit`` (words inside any occurrence), ``items`` (ids of the items found,
    rising) and ``spans`` (``start``, ``end`` character offsets of the found
    stretches in the original text).

    An automaton takes about 500 bytes for each benchmark word in every Python
    worker.  A benchmark of more than ``max_words`` words has several, one for each
    part; the documents are then stored once and scanned for each part.  NULL and empty texts have no words,
    in either table; items without an id are ignored; repeated items count once
    per id; an empty benchmark finds nothing.  Repeated documents give a row each, and
    an empty document table none.
    """
    parts = _send_parts(benchmark, window, item_column, item_text_column, max_words)
    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_column).cast("long").alias("id"),
                       F.col(text_column).cast("string").alias("text"))
    if len(parts) == 1:
        found = _scan(rows, parts[0])
    else:
        rows = durable(rows)  # each row keeps its number in all scans
        found = (reduce(DataFrame.union, [_scan(rows, part) for part in parts]).groupBy("row")
                 .agg(F.first("id").alias("id"), F.first("n_words").alias("n_words"),
                      F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items"),
                      F.flatten(F.collect_list("ranges")).alias("ranges")))
        found = found.mapInArrow(_merge_ranges, found.schema)
    n_hit = F.aggregate("ranges", F.lit(0).cast("long"), lambda n, r: n + r["hi"] - r["lo"])
    return found.select(F.col("id").alias(id_column), "n_words", n_hit.alias("n_hit"), "items",
                        F.transform("ranges", lambda r: F.struct(r["start"].alias("start"), r["end"].alias("end"))).alias("spans"))


def drop_contaminated_documents(docs: DataFrame, benchmark: DataFrame, window: int = 10, text_column: str = "text",
                                item_column: str = "item_id", item_text_column: str = "text",
                                max_words: int = 200_000) -> DataFrame:
    """The rows of ``docs`` without any passage that :func:`benchmark_hits` finds, with all columns."""
    parts = _send_parts(benchmark, window, item_column, item_text_column, max_words)

    def keep(part: _Part, at: int, clean: bool):
        def scan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            passages = part.finder()
            for batch in batches:
                wanted = [clean != bool(passages.find(normal_words(text.as_py()))[0]) for text in batch.column(at)]
                yield batch.filter(pa.array(wanted, pa.bool_()))
        return scan

    if len(parts) == 1:
        return docs.mapInArrow(keep(parts[0], docs.columns.index(text_column), True), docs.schema)
    rows = durable(docs.select(F.monotonically_increasing_id().alias("row"), F.struct("*").alias("doc")))
    texts = rows.select("row", F.col("doc")[text_column].alias("text"))
    found = reduce(DataFrame.union, [texts.mapInArrow(keep(part, 1, False), texts.schema).select("row") for part in parts])
    return rows.join(found, "row", "left_anti").select("doc.*")
