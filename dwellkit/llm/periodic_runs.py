"""Periodic runs of words: passages that repeat themselves at least three times in a row.

The words of a batch of documents are recompressed: equal neighbours become one
symbol (symbol, count), then pairs of a left and a right symbol become one, and so on
until each document is one symbol.  Equal passages are compressed alike but for their
ends, so the longest common extension of two places takes a few steps up and down the
levels instead of a comparison word by word.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import count

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dwellkit.llm.hashing import in_chunks, mix

#: A run has at least so many words and so many periods.
LEAST_WORDS, LEAST_PERIODS = 24, 3
#: Places compared at once, which bounds the memory that a long text takes.
QUERIES = 1 << 20

RESULT = "id long, n_words long, runs array<struct<start:long,length:long,period:long>>, collapsed string"


@dataclass
class Level:
    """Symbols of one level and how the next one groups them.

    Group ``g`` holds the symbols ``first[g]`` to ``first[g + 1] - 1``, and ``group``
    has the group of each symbol.  ``blocks``: groups are equal neighbours, else pairs.
    """

    symbols: np.ndarray
    first: np.ndarray
    group: np.ndarray
    blocks: bool


def _compress(symbols: np.ndarray, fixed: int, fresh: int, depth: int) -> tuple[Level, np.ndarray, int]:
    """One level over ``symbols``; symbols below ``fixed`` mark document ends and stay alone."""
    blocks = depth % 2 == 0
    if blocks:
        starts = np.concatenate(([True], symbols[1:] != symbols[:-1]))
    else:
        right = (mix(symbols.astype(np.uint64) + np.uint64(depth << 40)) & np.uint64(1)).astype(bool)
        inside = symbols >= fixed
        starts = np.concatenate(([True], ~(~right[:-1] & right[1:] & inside[:-1] & inside[1:])))
    first = np.append(np.flatnonzero(starts), len(symbols))
    sizes = np.diff(first)
    upper = symbols[first[:-1]].copy()
    grown = np.flatnonzero(sizes > 1)
    if len(grown):
        other = sizes[grown] if blocks else symbols[first[grown] + 1]
        codes = pd.factorize((upper[grown] << 32) | other)[0]
        upper[grown] = fresh + codes
        fresh += int(codes.max()) + 1
    return Level(symbols, first, np.cumsum(starts) - 1, blocks), upper, fresh


class Grammar:
    """Levels over the words of several documents, each between two end marks."""

    def __init__(self, words: np.ndarray, marks: int):
        """``words`` are symbols from 0; those below ``marks`` occur once, as end marks."""
        self.levels: list[Level] = []
        symbols, fresh = words, int(words.max()) + 1
        while len(symbols) > 2 * marks - 1:
            level, symbols, fresh = _compress(symbols, marks, fresh, len(self.levels))
            self.levels.append(level)
        self.top = symbols

    def extend(self, left: np.ndarray, right: np.ndarray, step: int) -> np.ndarray:
        """How many words from ``left`` on equal those from ``right`` on.

        ``step`` is 1 to compare forwards and -1 to compare backwards.  ``left`` and
        ``right`` differ and lie in one document.
        """
        a, b = left.copy(), right.copy()
        going = np.arange(len(a))
        stopped: list[np.ndarray] = []
        for level in self.levels:
            x, y = a[going], b[going]
            # Where both are at an edge of their groups, the groups are compared instead.
            inner = np.flatnonzero(~(self._at_edge(level, x, step) & self._at_edge(level, y, step)))
            u, v = x[inner], y[inner]
            same = level.symbols[u] == level.symbols[v]
            inner, u, v = inner[same], u[same], v[same]
            moved = np.minimum(self._left_in_group(level, u, step), self._left_in_group(level, v, step))
            x[inner] += step * moved
            y[inner] += step * moved
            a[going], b[going] = x, y
            up = self._at_edge(level, x, step) & self._at_edge(level, y, step)
            stopped.append(going[~up])
            going, x, y = going[up], x[up], y[up]
            a[going], b[going] = level.group[x], level.group[y]
        # Different documents' words never meet, so at the top all symbols differ.
        for level, here in zip(reversed(self.levels), reversed(stopped), strict=True):
            x, y = a[going], b[going]
            u, v = (level.first[x], level.first[y]) if step > 0 else (level.first[x + 1] - 1, level.first[y + 1] - 1)
            same = np.flatnonzero(level.symbols[u] == level.symbols[v])
            if level.blocks:
                sizes = np.minimum(level.first[x[same] + 1] - level.first[x[same]], level.first[y[same] + 1] - level.first[y[same]])
            else:
                sizes = 1
            u[same] += step * sizes
            v[same] += step * sizes
            a[going], b[going] = u, v
            going = np.concatenate((going, here))
        return (a - left) * step

    @staticmethod
    def _at_edge(level: Level, at: np.ndarray, step: int) -> np.ndarray:
        group = level.group[at]
        return level.first[group] == at if step > 0 else level.first[group + 1] - 1 == at

    @staticmethod
    def _left_in_group(level: Level, at: np.ndarray, step: int) -> np.ndarray:
        group = level.group[at]
        return level.first[group + 1] - at if step > 0 else at - level.first[group] + 1


def _grid(lengths: np.ndarray, starts: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places and periods to try: every run has one of its places, with its period, among them.

    In a run of period p, at least max(2 p, 24 - p) words equal the word p later, so
    a grid of that width hits one of them.
    """
    periods = np.where(lengths >= LEAST_WORDS, lengths // LEAST_PERIODS, 0)
    doc = np.repeat(np.arange(len(lengths)), periods)
    period = np.arange(len(doc)) - np.repeat(np.cumsum(periods) - periods, periods) + 1
    width = np.maximum((LEAST_PERIODS - 1) * period, LEAST_WORDS - period)
    places = -(-(lengths[doc] - period) // width)
    total = np.cumsum(places)
    at = 0
    while at < len(doc):
        end = max(at + 1, int(np.searchsorted(total, (total[at - 1] if at else 0) + QUERIES, side="right")))
        part = slice(at, end)
        each = np.repeat(np.arange(at, end), places[part])
        number = np.arange(len(each)) - np.repeat(total[part] - places[part] - (total[at - 1] if at else 0), places[part])
        yield starts[doc[each]] + number * width[each], period[each]
        at = end


def find_runs(documents: list[list[bytes]]) -> list[np.ndarray]:
    """Runs ``(start, length, period)`` of each document's words, by start and period.

    A run keeps its smallest period over at least 24 words and three periods, and no
    neighbouring word would keep it.
    """
    lengths = np.array([len(d) for d in documents], dtype=np.int64)
    marks = len(documents) + 1
    number = defaultdict(count(marks).__next__)
    starts = np.cumsum(lengths + 1) - lengths
    words = np.zeros(int(lengths.sum()) + marks, dtype=np.int64)
    for k, (doc, start) in enumerate(zip(documents, starts, strict=True)):
        words[start:start + len(doc)] = np.fromiter(map(number.__getitem__, doc), np.int64, len(doc))
        words[start - 1] = k
    words[-1] = marks - 1
    grammar = Grammar(words, marks)

    found = [np.zeros((0, 3), dtype=np.int64)]
    for place, period in _grid(lengths, starts):
        equal = words[place] == words[place + period]
        place, period = place[equal], period[equal]
        end = place + period + grammar.extend(place, place + period, 1)
        start = place + 1 - grammar.extend(place, place + period, -1)
        keep = end - start >= np.maximum(LEAST_WORDS, LEAST_PERIODS * period)
        found.append(np.unique(np.stack((start[keep], end[keep], period[keep]), axis=1), axis=0))
    runs = np.unique(np.concatenate(found), axis=0)
    # A multiple of a run's period gives the same words again: keep the smallest.
    first = np.concatenate(([True], (runs[1:, :2] != runs[:-1, :2]).any(axis=1)))[:len(runs)]
    runs = runs[first]
    runs = runs[np.lexsort((runs[:, 2], runs[:, 0]))]
    bounds = np.searchsorted(runs[:, 0], np.append(starts, len(words)))
    return [np.stack((own[:, 0] - start, own[:, 1] - own[:, 0], own[:, 2]), axis=1)
            for start, own in ((s, runs[lo:hi]) for s, lo, hi in zip(starts, bounds[:-1], bounds[1:], strict=True))]


def collapse(words: list[bytes], runs: np.ndarray) -> bytes:
    """The words joined by blanks, without those that any run has after its first period."""
    if not len(runs):
        return b" ".join(words)
    change = np.zeros(len(words) + 1, dtype=np.int64)
    np.add.at(change, runs[:, 0] + runs[:, 2], 1)
    np.add.at(change, runs[:, 0] + runs[:, 1], -1)
    return b" ".join([words[k] for k in np.flatnonzero(np.cumsum(change[:-1]) == 0)])


def periodic_runs(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Periodic runs of every whole text, and the text with each run cut to one period.

    Returns one row per row: id, ``n_words``, ``runs`` (start, length and period in
    words, by start and then period) and ``collapsed``.  Words are separated by ASCII
    white space.  NULL, empty and blank texts have no words, no runs and an empty
    ``collapsed``; repeated rows are treated alike, NULL ids stay; an empty table
    gives no rows; other columns are not read.
    """
    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = ((t.as_py() or "").encode("utf-8", "surrogatepass") for t in batch.column(1))
            sizes, runs, collapsed = [], [], []
            for chunk in in_chunks(texts):
                documents = [text.split() for text in chunk]
                for words, own in zip(documents, find_runs(documents), strict=True):
                    sizes.append(len(words))
                    runs.append(own)
                    collapsed.append(collapse(words, own))
            flat = np.concatenate([np.zeros((0, 3), dtype=np.int64), *runs])
            ends = np.cumsum([0, *map(len, runs)])
            spans = pa.StructArray.from_arrays([pa.array(flat[:, k]) for k in range(3)], names=["start", "length", "period"])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.ListArray.from_arrays(pa.array(ends, pa.int32()), spans),
                 pa.array(collapsed, pa.binary()).cast(pa.string())], names=["id", "n_words", "runs", "collapsed"])

    return (docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).cast("string").alias("text"))
            .mapInArrow(search, RESULT).withColumnRenamed("id", id_column))
