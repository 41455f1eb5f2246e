"""Groups of near-identical documents, found by a Hamming join of MinHash signatures.

Every text becomes the set of its 5-word shingles and a signature of b-bit
MinHash values: two sets of similarity s agree in each slot with probability s.
The slots are cut into chunks, and a document is filed under each chunk with
each allowed set of slots left out.  By the pigeonhole principle two signatures
that differ in at most ``chunks * (errors + 1) - 1`` slots share such a key, so
no pair within that distance is missed.  At similarity 0.85 a pair lies outside
all keys with a probability below one in a million.

Groups of copies cost no more than their size:

* documents with equal shingle sets are represented by one of them;
* in keys that many documents share, they are first compared with one leader only;
* members that are still apart are compared in blocks of bounded size, each of
  which returns only the links that join groups.

Pairs are ruled out only by their sizes and by their full shingle sets, so every
pair that shares a key is decided exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logtally.llm import words
from logtally.llm.components import connected_components
from logtally.llm.work import WorkingTables, saved
from logtally.session import python_workers_import_logtally

SLOT_BITS = 16
# Shingles in a block; a member counts as this many at least, which bounds the members of a block.
BLOCK_SHINGLES = 1_000_000
_LEAST_WEIGHT = 100
# Keys with more members than this are compared with a leader first.
LEADER_MEMBERS = 100
# Bits of the bitmap that tells which texts are needed, and of each of its rows.
MARKS, MARK_ROW_BITS = 1 << 25, 1 << 15


@dataclass(frozen=True)
class Index:
    """How signatures are cut: ``chunks`` of ``slots`` values, ``errors`` of which may differ in each."""

    chunks: int = 7
    slots: int = 4
    errors: int = 1

    @property
    def distance(self) -> int:
        """Signatures that differ in up to this many slots always share a key."""
        return self.chunks * (self.errors + 1) - 1

    def keys(self, signatures: np.ndarray) -> np.ndarray:
        """For each signature (a row) its chunks with every choice of ``errors`` slots left out, each key naming its place."""
        left = list(combinations(range(self.slots), self.slots - self.errors))
        slots = np.array([[chunk * self.slots + i for i in some] for chunk in range(self.chunks) for some in left])
        keys = np.broadcast_to(words.mix(np.arange(len(slots), dtype=np.uint64)), (len(signatures), len(slots)))
        for column in slots.T:
            keys = words.mix(keys ^ signatures[:, column])
        return keys.view(np.int64)


def minhashes(shingles: np.ndarray, factors: np.ndarray) -> np.ndarray:
    """The smallest value of each of several hash functions over a set of shingles."""
    short = (shingles >> np.uint64(32)).astype(np.uint32)
    smallest = np.full(len(factors), 2**32 - 1, np.uint32)
    for at in range(0, len(short), 2048):  # blocks that stay in the processor's cache
        np.minimum(smallest, (short[at : at + 2048, None] * factors).min(axis=0), out=smallest)
    return smallest


def _describe(batches: Iterator[pa.RecordBatch], index: Index) -> Iterator[pa.RecordBatch]:
    slots = index.chunks * index.slots
    factors = np.random.Generator(np.random.PCG64(7)).integers(0, 2**31, slots, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
    for batch in (whole.slice(at, 512) for whole in batches for at in range(0, len(whole), 512)):
        sizes, sums, values = np.zeros(len(batch), np.int64), np.zeros((len(batch), 2), np.uint64), np.zeros((len(batch), slots), np.uint64)
        for i, text in enumerate(words.texts(batch.column(1))):
            if text is not None and len(found := np.unique(words.shingles(words.words(text)))):
                sizes[i], sums[i], values[i] = len(found), [found.sum(), words.mix(found).sum()], minhashes(found, factors)
        keys = index.keys(words.mix(values) >> np.uint64(64 - SLOT_BITS))
        lists = pa.ListArray.from_arrays(pa.array(np.arange(len(batch) + 1, dtype=np.int32) * keys.shape[1]), pa.array(keys.ravel()))
        yield pa.RecordBatch.from_arrays([batch.column(0), *(pa.array(c) for c in (sizes, *np.ascontiguousarray(sums.view(np.int64).T))), lists], names=["id", "n_shingles", "set1", "set2", "keys"])


def describe(docs: DataFrame, index: Index) -> DataFrame:
    """Per document: size and fingerprint of its shingle set, and its keys."""
    python_workers_import_logtally(docs.sparkSession)
    return docs.mapInArrow(lambda batches: _describe(batches, index), "id long, n_shingles long, set1 long, set2 long, keys array<long>")


def _shingle_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sets = [np.unique(words.shingles(words.words(t))).astype(np.int64) if t is not None else np.zeros(0, np.int64) for t in words.texts(batch.column(1))]
        ends = np.cumsum([0, *map(len, sets)]).astype(np.int32)
        values = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate([np.zeros(0, np.int64), *sets])))
        yield pa.RecordBatch.from_arrays([batch.column(0), values], names=["id", "shingles"])


def _with_marks(docs: DataFrame, id_col: str, ids: DataFrame) -> DataFrame:
    """``docs`` with a column ``_marked``, true for rows whose id is in ``ids`` and for a few others.

    Texts stay where they are read: what is sent to them is a bitmap of hashed ids,
    MARKS bits (4 MB) in rows of 4 KB, however many ids there are.
    """
    place = F.pmod(F.xxhash64(F.col(id_col).cast("long")), F.lit(MARKS))
    row, bit = F.floor(place / MARK_ROW_BITS), place % MARK_ROW_BITS
    marks = ids.groupBy(row.alias("_row")).agg(F.bitmap_construct_agg(bit).alias("_marks"))
    byte = F.conv(F.hex(F.substring("_marks", (F.floor(bit / 8) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
    marked = F.coalesce(F.call_function("getbit", byte, (bit % 8).cast("int")) == 1, F.lit(False))
    return docs.join(F.broadcast(marks), row == F.col("_row"), "left").select(*docs.columns, marked.alias("_marked"))


def shingle_sets(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """(id, shingles) of the documents in ``ids``, and of a few others."""
    wanted = _with_marks(docs, "id", ids).filter("_marked").select("id", "text")
    return wanted.mapInArrow(_shingle_sets, "id long, shingles array<long>")


def joining_links(groups: np.ndarray, sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Pairs of similar sets that join groups, as few as it takes: at most one fewer than there are sets.

    Common shingles are counted by looking up, for each shingle of a set, which
    other sets hold it.
    """
    sizes = np.array(list(map(len, sets)))
    shingles, owners = np.concatenate(sets), np.repeat(np.arange(len(sets)), sizes)
    order = np.argsort(shingles, kind="stable")
    ordered, holders = shingles[order], owners[order]
    links, group = [], np.unique(groups, return_inverse=True)[1]
    for row, own in enumerate(sets):
        apart = (group != group[row]) & (100 * np.minimum(sizes, sizes[row]) >= percent * np.maximum(sizes, sizes[row]))
        apart[:row] = False
        if not apart.any():
            continue
        first, last = np.searchsorted(ordered, own, "left"), np.searchsorted(ordered, own, "right")
        n = last - first
        common = np.bincount(holders[np.repeat(first - np.cumsum(n) + n, n) + np.arange(n.sum())], minlength=len(sets))
        for other in np.flatnonzero(apart & (100 * common >= percent * (sizes + sizes[row] - common))):
            if group[other] != group[row]:
                links.append((row, int(other)))
                group[group == group[other]] = group[row]
    return links


def _leader_links(members: DataFrame, sets: DataFrame, percent: int, work: WorkingTables) -> DataFrame:
    """The similar ones among the pairs of a member and its key's leader, as (a, b)."""
    pairs = work.saved(members.select(F.col("leader").alias("a"), F.col("id").alias("b")).distinct(), "leader-pairs")
    # The leader's side comes last: Spark splits what many members ask for over several tasks.
    both = pairs.join(sets.select(F.col("id").alias("b"), F.col("shingles").alias("y")), "b").join(sets.select(F.col("id").alias("a"), F.col("shingles").alias("x")), "a")
    common = F.size(F.array_intersect("x", "y"))
    return work.saved(both.filter(100 * common >= percent * (F.size("x") + F.size("y") - common)).select("a", "b"), "links")


def _units(members: DataFrame) -> DataFrame:
    """(unit, id, n_shingles, component): the members of every key together in a unit, with few repetitions.

    Similar documents share many keys.  Every document goes to the smallest id
    that it shares a key with; keys whose members all go to the same one are
    covered by that unit.  Any other key is a unit of its own.
    """
    first = members.groupBy("key").agg(F.min("id").alias("first"))
    goes = members.join(first, "key").groupBy("id").agg(F.min("first").alias("goes_to"))
    going = members.join(goes, "id")
    keys = going.groupBy("key").agg(F.min("goes_to").alias("low"), F.max("goes_to").alias("high"))
    unit = F.when(F.col("low") == F.col("high"), F.xxhash64("low", F.lit("id"))).otherwise(F.xxhash64("key"))
    return going.join(keys, "key").select(unit.alias("unit"), "id", "n_shingles", "component").distinct()


def _block_links(members: DataFrame, groups: DataFrame, sets: DataFrame, percent: int, work: WorkingTables) -> DataFrame:
    """Links that join groups still apart within a key, as (a, b).

    The members of a unit are dealt out to blocks of bounded size, and every block
    is compared with itself and each other one in a task of its own.
    """
    placed = members.join(groups, "id", "left").select("key", "id", "n_shingles", F.coalesce("component", "id").alias("component"))
    apart = placed.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high")).filter("low < high")
    together = work.saved(_units(work.saved(placed.join(apart.select("key"), "key"), "open-keys")), "units")
    weight = F.sum(F.greatest(F.col("n_shingles"), F.lit(_LEAST_WEIGHT)))
    sized = together.join(together.groupBy("unit").agg(F.ceil(weight / BLOCK_SHINGLES).alias("blocks")), "unit")
    block, other = F.pmod(F.xxhash64("id"), F.col("blocks")), F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))
    dealt = work.saved(sized.select("unit", "id", "component", block.alias("block"), other.alias("other")), "blocks")
    units = dealt.select("unit", "id", "component", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))

    def compare(unit: pa.Table) -> pa.Table:
        ids = unit["id"].to_numpy()
        sets = [row.values.to_numpy() for row in unit["shingles"]]
        links = np.array(joining_links(unit["component"].to_numpy(), sets, percent), np.int64).reshape(-1, 2)
        return pa.table({"a": ids[links[:, 0]], "b": ids[links[:, 1]]})

    return work.saved(units.join(sets, "id").groupBy("unit", "low", "high").applyInArrow(compare, "a long, b long"), "links")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", percent: int = 80, index: Index = Index()) -> DataFrame:
    """(id, n_shingles, component_id, kept) for every row of ``docs``; ids must be unique.

    Documents are linked when 100 * common shingles >= ``percent`` * all their
    shingles; ``component_id`` is the smallest id reachable over links and
    ``kept`` marks the row that has it.  Texts of fewer than five words count as
    one shingle.  Null texts and texts without words have no shingles and are
    linked with nothing.  Other columns are ignored; no rows give no rows.  A
    row without an id is kept only if no row with an id has its shingles.
    """
    docs = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    with WorkingTables() as work:
        known = work.saved(describe(docs, index), "signatures")
        filled = known.filter("n_shingles > 0")
        sets = work.saved(filled.groupBy("set1", "set2").agg(F.min("id").alias("id")), "equal-sets")
        keyed = filled.join(sets.select("id"), "id", "left_semi").select("id", "n_shingles", F.explode("keys").alias("key"))
        shared = keyed.groupBy("key").agg(F.min("id").alias("leader"), F.count(F.lit(1)).alias("members")).filter("members > 1")
        members = work.saved(keyed.join(shared, "key"), "shared-keys")
        shingled = work.saved(shingle_sets(docs, members.select("id").distinct()), "shingles")
        led = F.col("members") > LEADER_MEMBERS
        links = _leader_links(members.filter(led & (F.col("id") != F.col("leader"))), shingled, percent, work)
        groups = connected_components(links, work)
        more = _block_links(members.filter(~led | (F.col("id") != F.col("leader"))), groups, shingled, percent, work)
        if not more.isEmpty():
            groups = connected_components(links.union(more), work)
        smallest = sets.join(groups, "id", "left").select("set1", "set2", F.coalesce("component", "id").alias("component_id"))
        grouped = filled.select("id", "n_shingles", "set1", "set2").join(smallest, ["set1", "set2"]).select("id", "n_shingles", "component_id")
        alone = known.filter("n_shingles = 0").select("id", "n_shingles", F.col("id").alias("component_id"))
        found = saved(grouped.union(alone), "groups")
    return found.select(F.col("id").alias(id_col), "n_shingles", "component_id", F.col("id").eqNullSafe(F.col("component_id")).alias("kept"))


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", percent: int = 80) -> DataFrame:
    """``docs`` with one document of each group of near-identical ones, all columns unchanged.

    Rows that repeat both id and text count as one document.  Rows without an id
    all stay, as do different texts under one id if one of them is kept.
    """
    copies = saved(near_duplicates(docs, id_col, text_col, percent).groupBy(id_col).agg(F.count_if("kept").alias("copies")), "kept")
    others = copies.filter("copies <> 1").select(id_col)
    told = _with_marks(docs, id_col, others)
    # Only the few rows that may have to go are shuffled with their texts.
    doubtful = told.filter("_marked").select(docs.columns).join(others, id_col, "left_anti").select(docs.columns)
    once = told.filter("not _marked").select(docs.columns).union(doubtful)
    repeated = copies.filter((F.col("copies") > 1) & F.col(id_col).isNotNull()).select(id_col)
    if repeated.isEmpty():
        return once
    return once.union(docs.join(repeated, id_col, "left_semi").select(docs.columns).dropDuplicates([id_col, text_col]))
