"""Placing rows on shards through a lookup table that changes little when shards come or go.

Every shard has its own order of preference over the slots of a table of prime
size.  Shards take turns, each claiming the first slot of its order that is
still free, until none is left: shares differ by one slot at most.  A row's key
is hashed to a slot, and the table, a few hundred kilobytes whatever the data,
is broadcast, so placing a row takes one lookup.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TABLE_SIZE = 65_537  # a prime; with 64 shards their shares differ by 0.1 per cent


def fill_table(shards: list[str], size: int = TABLE_SIZE) -> list[int]:
    """The shard (by its place in ``shards``) that claims each slot; ``size`` must be prime."""
    if not 0 < len(shards) <= size or any(size % i == 0 for i in range(2, int(size**0.5) + 1)):
        raise ValueError("the table needs a prime size and at least one slot for each shard")
    orders = []
    for name in shards:
        digest = hashlib.sha256(name.encode()).digest()
        orders.append((int.from_bytes(digest[:8]) % size, int.from_bytes(digest[8:16]) % (size - 1) + 1))
    table, wanted = [-1] * size, [0] * len(shards)
    for turn in range(size):
        shard = turn % len(shards)
        start, step = orders[shard]
        while table[slot := (start + wanted[shard] * step) % size] >= 0:
            wanted[shard] += 1
        table[slot] = shard
    return table


def assign_shards(rows: DataFrame, shards: int | list[str] = 64, key: str = "doc_id", size: int = TABLE_SIZE) -> DataFrame:
    """``rows`` with columns ``slot`` and ``shard``; equal keys share a shard, a null key is a key like any other.

    ``shards`` is their number or their names.  Columns that ``rows`` already
    has under these two names are replaced.  Choose a key of many values: all
    rows of one key land in one shard.
    """
    names = [f"shard-{i}" for i in range(shards)] if isinstance(shards, int) else shards
    claimed = ",".join(map(str, fill_table(names, size)))
    table = rows.sparkSession.range(1).select(F.posexplode(F.split(F.lit(claimed), ",").cast("array<int>")).alias("slot", "shard"))
    placed = rows.drop("slot", "shard").withColumn("slot", F.pmod(F.xxhash64(F.col(key)), F.lit(size)).cast("int"))
    return placed.join(F.broadcast(table), "slot").select(*[F.col(f"`{c}`") for c in placed.columns], "shard")
