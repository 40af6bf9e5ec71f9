"""Vectorised hashes of words, word sequences and character n-grams.

Texts are handled as UTF-8 buffers.  A substring's hash is a difference of two
prefix sums of ``byte * P**position`` (modulo 2**64), scaled back to position
zero and mixed, so every word and every n-gram of a buffer is hashed in a few
numpy passes, and equal strings hash alike in every process.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_powers: dict[str, np.ndarray] = {}

#: Bytes that end a word: blank, tab, line feed, vertical tab, form feed, carriage return.
IS_WORD_BYTE = np.ones(256, dtype=bool)
IS_WORD_BYTE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = False


def _power_table(base: int, n: int) -> np.ndarray:
    key = hex(base)
    table = _powers.get(key)
    if table is None or len(table) < n:
        table = np.full(max(n, 1 << 16), base, dtype=np.uint64)
        table[0] = 1
        table = _powers[key] = np.multiply.accumulate(table)
    return table[:n]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection)."""
    h = h ^ (h >> np.uint64(33))
    h = h * np.uint64(0xFF51AFD7ED558CCD)
    h = h ^ (h >> np.uint64(29))
    h = h * np.uint64(0xC4CEB9FE1A85EC53)
    return h ^ (h >> np.uint64(32))


class Buffer:
    """Several texts in one byte buffer, with the position and hash of every word.

    ``first_word[i]:first_word[i + 1]`` are the words of text ``i``.
    """

    def __init__(self, texts: list[bytes]):
        joined = b" " + b" ".join(texts) + b" "
        self.data = np.frombuffer(joined, dtype=np.uint8)
        sums = np.zeros(len(self.data) + 1, dtype=np.uint64)
        np.cumsum(self.data * _power_table(_BASE, len(self.data)), out=sums[1:], dtype=np.uint64)
        self._sums = sums
        word = IS_WORD_BYTE[self.data]
        edge = np.flatnonzero(word[1:] != word[:-1]) + 1
        self.starts, self.ends = edge[0::2], edge[1::2]
        lengths = np.fromiter((len(t) + 1 for t in texts), dtype=np.int64, count=len(texts))
        offsets = np.concatenate(([1], 1 + np.cumsum(lengths)))
        self.first_word = np.searchsorted(self.starts, offsets)

    def hash_spans(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Hash of the bytes of each span."""
        raw = (self._sums[ends] - self._sums[starts]) * _power_table(_INVERSE, len(self.data))[starts]
        return mix(raw + (ends - starts).astype(np.uint64))

    def words(self) -> np.ndarray:
        return self.hash_spans(self.starts, self.ends)


def in_chunks(texts: Iterable[bytes], limit: int = 1 << 20) -> Iterator[list[bytes]]:
    """Group texts so that each group holds about ``limit`` bytes, or one longer text."""
    chunk: list[bytes] = []
    size = 0
    for text in texts:
        if chunk and size + len(text) > limit:
            yield chunk
            chunk, size = [], 0
        chunk.append(text)
        size += len(text) + 1
    if chunk:
        yield chunk


def shingle_sets(texts: Iterable[bytes], width: int) -> Iterator[np.ndarray]:
    """Sorted distinct hashes of each text's runs of ``width`` words.

    A text with fewer words has its whole word sequence as the only run; one
    without words has an empty set.
    """
    factors = [pow(0xD6E8FEB86659FD93, j + 1, 1 << 64) for j in range(width)]
    for chunk in in_chunks(texts):
        buffer = Buffer(chunk)
        words = buffer.words()
        runs = np.zeros(max(0, len(words) - width + 1), dtype=np.uint64)
        for j in range(width):
            runs += words[j:j + len(runs)] * np.uint64(factors[j])
        runs = mix(runs)
        for lo, hi in zip(buffer.first_word[:-1], buffer.first_word[1:], strict=True):
            if hi - lo >= width:
                yield np.unique(runs[lo:hi - width + 1])
            elif hi > lo:
                short = sum(int(w) * f for w, f in zip(words[lo:hi], factors, strict=False))
                yield mix(np.array([(short + int(hi - lo)) % (1 << 64)], dtype=np.uint64))
            else:
                yield np.zeros(0, dtype=np.uint64)
