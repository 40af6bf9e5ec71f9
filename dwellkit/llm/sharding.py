"""Assign rows to shards through a permutation-filled lookup table."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Default number of table slots: a prime, far above the number of shards.
SLOTS = 65_537


def lookup_table(shards: Sequence[str], slots: int = SLOTS) -> np.ndarray:
    """The shard number of every slot.

    Each shard has its own order of preference over all slots, a permutation
    ``(offset + j * skip) % slots`` that depends only on its name.  Shards take
    turns; each claims its first free slot.  Slot counts differ by one at most,
    and adding or removing a shard moves few slots of the others.
    """
    if slots < 2 or any(slots % d == 0 for d in range(2, int(slots ** 0.5) + 1)):
        raise ValueError(f"the number of slots must be prime, not {slots}")
    if not 0 < len(set(shards)) == len(shards) <= slots:
        raise ValueError("shards need distinct names, at least one and at most one per slot")
    offsets = [xxhash.xxh64_intdigest(s, seed=1) % slots for s in shards]
    skips = [xxhash.xxh64_intdigest(s, seed=2) % (slots - 1) + 1 for s in shards]
    table = np.full(slots, -1, dtype=np.int32)
    filled = 0
    while True:
        for k, skip in enumerate(skips):
            while table[offsets[k]] >= 0:
                offsets[k] = (offsets[k] + skip) % slots
            table[offsets[k]] = k
            filled += 1
            if filled == slots:
                return table


def assign_shards(rows: DataFrame, shards: Sequence[str], key: str = "doc_id", slots: int = SLOTS) -> DataFrame:
    """Add ``slot`` and ``shard`` (a name) to every row, by the hash of ``key``.

    The lookup table has ``slots`` rows whatever the data's size, so it is
    broadcast and each row is placed by one lookup, without moving rows.  Rows
    with equal keys share a shard; a NULL key has a slot like any other value.
    Existing ``slot`` and ``shard`` columns are replaced.  An empty table gives
    no rows.
    """
    table = rows.sparkSession.createDataFrame(
        [(i, shards[k]) for i, k in enumerate(lookup_table(shards, slots).tolist())], "slot int, shard string")
    kept = [c for c in rows.columns if c not in ("slot", "shard")]
    placed = rows.select(*kept, F.pmod(F.xxhash64(F.col(key)), F.lit(slots)).cast("int").alias("slot"))
    return placed.join(F.broadcast(table), "slot").select(*kept, "slot", "shard")


def write_shards(rows: DataFrame, shards: Sequence[str], path: str, key: str = "doc_id", files: int = 1) -> DataFrame:
    """Write whole rows to ``path``, one folder per shard with up to ``files`` files, and read them back.

    The result has all columns of ``rows`` and ``shard``.  An empty table gives no rows.
    """
    placed = assign_shards(rows, shards, key).drop("slot")
    file = F.pmod(F.xxhash64(F.col(key), F.lit(1)), F.lit(files))
    placed.repartition(len(shards) * files, "shard", file).write.partitionBy("shard").parquet(path)
    return rows.sparkSession.read.schema(placed.schema).parquet(path)
