"""Finding passages of benchmark items in documents, so that models are not trained on their own tests.

SimHash fingerprints of 64 bits are taken of windows that are nearly as long as an
item, all over a document, and looked up among the items' fingerprints.  A
document's windows start every few words and an item's at every word, with room
for all starts between two of the document's: wherever a passage lies, one of its
windows is the same on both sides.  The bits are cut into four blocks of which at least one differs in no more than one bit if the
whole differs in up to seven; items are filed under all such values of each
block, so no window within that distance is missed.  A long item has windows in
each of its successive segments, so any part of it leads to it.  A found passage
counts if its weighted 5-word shingles are at least 80 per cent similar to those
of the whole item.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logtally.llm import words
from logtally.llm.work import saved
from logtally.session import python_workers_import_logtally

BLOCKS, BLOCK_BITS = 4, 16
BLOCK_ERRORS = 1
RADIUS = BLOCKS * (BLOCK_ERRORS + 1) - 1
# Window sizes and the steps between windows are multiples of this many words.
STEP = 3
# Items whose fingerprints are sent to the executors in one pass over the documents: below 100 MB.
ITEMS_A_PASS = 20_000
CHARACTERS_A_PASS = 3_000_000
# Longer items are fingerprinted in segments of equal length, none longer than this.
SEGMENT_WORDS = 250

FOUND = "array<struct<item_id: bigint, similarity: double, first_word: bigint, n_words: bigint>>"


def step_of(size: int) -> int:
    """Words from one window of a document to the next."""
    return STEP * max(1, size // (4 * STEP))


def window_size(n_words: int) -> int:
    """The largest size, in a series growing by about a quarter, that leaves an item of ``n_words`` a window for each start within a step."""
    size = larger = STEP
    while larger + step_of(larger) - 1 <= n_words:
        size, larger = larger, larger + STEP * max(1, round(larger / STEP / 4))
    return size


def fingerprints(hashes: np.ndarray, sizes: list[int], step: int = STEP):
    """(size, starts, fingerprints) of windows that start at multiples of ``step``, or of ``step_of`` their size if that is larger.

    A window's bit is the one that most of its words' hashes have; sizes are multiples of ``step``.
    """
    bits = np.unpackbits(hashes[: len(hashes) // step * step].view(np.uint8)).reshape(-1, 64)
    ones = np.zeros((len(bits) // step + 1, 64), np.uint16)
    np.cumsum(sum(bits[i::step] for i in range(step)), axis=0, dtype=np.uint16, out=ones[1:])
    for size in sizes:
        if len(bits) >= size:
            every = step_of(size) // step if step > 1 else 1
            most = ones[size // step :: every] - ones[: len(ones) - size // step : every] > size // 2
            yield size, np.arange(len(most)) * every * step, np.packbits(most, axis=1).view(np.uint64)[:, 0]


class _Item:
    """The weighted shingles of an item, to measure passages by."""

    def __init__(self, item_id: int, hashes: np.ndarray):
        self.id = item_id
        self.values, counts = np.unique(words.shingles(hashes), return_counts=True)
        self.size, self.counts = int(counts.sum()), counts.astype(np.int32)

    def _places(self, shingles: np.ndarray) -> np.ndarray:
        """Which of the item's shingles each one is, -1 for none."""
        at = np.minimum(np.searchsorted(self.values, shingles), len(self.values) - 1)
        return np.where(self.values[at] == shingles, at, -1)

    def similarity(self, shingles: np.ndarray) -> float:
        """Shingles in common over shingles in either, each counted as often as it occurs."""
        places = self._places(shingles)
        common = int(np.minimum(np.bincount(places[places >= 0], minlength=len(self.values)), self.counts).sum())
        return common / (len(shingles) + self.size - common)

    def densest(self, shingles: np.ndarray, similarity: float) -> tuple[int, int]:
        """First and end of the run that is at least so similar to the item, if any is.

        A run is if its shingles in common outweigh its others, those counted ``similarity`` times, by enough: the run with the largest sum decides.
        """
        places = self._places(shingles)
        order = np.argsort(places, kind="stable")
        ordered = places[order]
        common = np.zeros(len(places), bool)
        common[order] = (ordered >= 0) & (np.arange(len(places)) - np.searchsorted(ordered, ordered) < self.counts[ordered])
        sums = np.concatenate(([0.0], np.cumsum(np.where(common, 1.0, -similarity))))
        end = int((sums[1:] - np.minimum.accumulate(sums[:-1])).argmax()) + 1
        return int(sums[:end].argmin()), end

    def best_passage(self, shingles: np.ndarray, starts: set[int], least: float) -> tuple[float, int, int] | None:
        """(similarity, first word, words) of the most similar passage near any of ``starts``, where the item would begin; None below ``least``."""
        aligned = []
        for start in starts:
            first, end = max(start, 0), min(start + self.size, len(shingles))
            if first < end:
                aligned.append((self.similarity(shingles[first:end]), -first, -end))
        best, room, tried = max(aligned, default=(0.0, 0, 0)), int(self.size * (1 / least - 1)) + 1, []
        for _, first, end in sorted(aligned, reverse=True) if best[0] < 1 else ():
            if all(abs(first - other) > room // 2 for other in tried):  # words may be missing, added or replaced at either end or within
                tried.append(first)
                low, high = max(0, -first - room), min(len(shingles), -end + room)
                while True:
                    first, end = self.densest(shingles[low:high], max(best[0], least))
                    found = (self.similarity(shingles[low + first : low + end]), -low - first, -low - end)
                    if found[0] <= best[0]:
                        break
                    best = found
        return (best[0], -best[1], best[1] - best[2] + words.SHINGLE_WORDS - 1) if best[0] >= least else None


class _Windows:
    """All item windows of one size, filed by block value."""

    def __init__(self, entries: list[tuple[int, int, int]]):
        prints, items, offsets = zip(*entries)
        self.prints, self.items, self.offsets = np.array(prints, np.uint64), np.array(items, np.int32), np.array(offsets, np.int32)
        flips = np.array([0, *(1 << b for b in range(BLOCK_BITS))], np.uint16)
        values = (self.prints.view(np.uint16).reshape(-1, BLOCKS)[:, :, None] ^ flips).transpose(1, 0, 2)
        order = np.argsort(values.reshape(BLOCKS, -1), axis=1, kind="stable")
        self.entry = (order // len(flips)).astype(np.int32)
        counts = [np.bincount(v.ravel(), minlength=1 << BLOCK_BITS) for v in values]
        self.starts = [np.concatenate(([0], np.cumsum(n))).astype(np.int32) for n in counts]
        self.filed = [n > 0 for n in counts]

    def near(self, prints: np.ndarray) -> Iterator[tuple[int, int]]:
        """(window, entry) pairs within the radius."""
        found = []
        for block in range(BLOCKS):
            values = np.ascontiguousarray(prints.view(np.uint16)[block::BLOCKS])
            at = np.flatnonzero(self.filed[block][values])
            value = values[at].astype(np.int32)
            first = self.starts[block][value]
            n = self.starts[block][value + 1] - first
            window = np.repeat(at, n)
            entry = self.entry[block][np.repeat(first - np.cumsum(n) + n, n) + np.arange(len(window))]
            close = np.flatnonzero(np.bitwise_count(prints[window] ^ self.prints[entry]) <= RADIUS)
            found.append(window[close] * len(self.prints) + entry[close])
        return ((int(x) // len(self.prints), int(x) % len(self.prints)) for x in np.unique(np.concatenate(found)))


class ItemIndex:
    """The items of one pass: their shingles, and the fingerprints of their windows by size."""

    def __init__(self, items: list[tuple[int, str]], similarity: float):
        self.similarity = similarity
        self.items, self.longest, by_size = [], 0, {}
        self.short: dict[int, list[tuple[int, int]]] = {}  # (item, words) of items of fewer words than a shingle
        for item_id, text in items:
            hashes = words.words(np.frombuffer(text.encode(), np.uint8))
            if len(hashes) >= words.SHINGLE_WORDS:
                segments = -(-len(hashes) // SEGMENT_WORDS)
                for k in range(segments):
                    first, end = k * len(hashes) // segments, (k + 1) * len(hashes) // segments
                    size = window_size(end - first)
                    _, _, prints = next(fingerprints(hashes[first:end], [size], step=1))
                    by_size.setdefault(size, []).extend((int(p), len(self.items), first + offset) for offset, p in enumerate(prints))
                    self.longest = max(self.longest, end - first)
                self.items.append(_Item(item_id, hashes))
            elif len(hashes):
                self.short.setdefault(int(words.shingles(hashes)[0]), []).append((len(self.items), len(hashes)))
                self.items.append(_Item(item_id, hashes))
        self.windows = {size: _Windows(entries) for size, entries in sorted(by_size.items())}

    def _starts(self, texts: pa.Array) -> list[dict[int, set[int]]]:
        """For each text the items that it may hold, and the words where they would begin (below 0: before the text)."""
        starts: list[dict[int, set[int]]] = [{} for _ in range(len(texts))]
        for hashes, rows, places in words.in_blocks(texts, self.longest, size=65_536) if self.windows else ():
            for size, at, prints in fingerprints(hashes, list(self.windows)):
                windows = self.windows[size]
                for window, entry in windows.near(prints):
                    middle = at[window] + size // 2  # a window may begin in the text before
                    starts[rows[middle]].setdefault(int(windows.items[entry]), set()).add(int(places[middle] - size // 2 - windows.offsets[entry]))
        return starts

    def find(self, texts: pa.Array) -> list[dict[int, tuple]]:
        """For each text its best passage of each item: {item: (similarity, first word, words)}."""
        found: list[dict[int, tuple]] = [{} for _ in range(len(texts))]
        for row, (text, starts) in enumerate(zip(words.texts(texts), self._starts(texts))):
            if self.short and text is not None and 0 < len(text.tobytes().split(None, words.SHINGLE_WORDS - 1)) < words.SHINGLE_WORDS:
                whole = int(words.shingles(words.words(text))[0])
                found[row] = {item: (1.0, 0, n) for item, n in self.short.get(whole, ())}
            hashes = words.words(text) if starts else ()
            if len(hashes) >= words.SHINGLE_WORDS:
                shingles = words.shingles(hashes)
                for item, places in starts.items():
                    if best := self.items[item].best_passage(shingles, places, self.similarity):
                        found[row][item] = best
        return found


def _finder(index: ItemIndex):
    kind = pa.list_(pa.struct([("item_id", pa.int64()), ("similarity", pa.float64()), ("first_word", pa.int64()), ("n_words", pa.int64())]))

    @F.arrow_udf(FOUND)
    def find(texts: pa.Array) -> pa.Array:
        return pa.array([[dict(zip(kind.value_type.names, (index.items[item].id, *best))) for item, best in sorted(row.items())] for row in index.find(texts)], kind)

    return find


def with_leaks(docs: DataFrame, benchmark: DataFrame, text_col: str = "text", similarity: float = 0.8, id_col: str = "item_id", item_col: str = "text", column: str = "leaks") -> DataFrame:
    """``docs`` with ``leaks`` (or another ``column``, replaced if it exists): the benchmark items that each text holds, with the best passage of each.

    Null and short texts hold none.  Items of fewer than five words are
    found only in texts that consist of them, as any text may hold those; null and
    empty ones nowhere; repeated items are each reported.  The
    documents are read in place.  A benchmark of more than ITEMS_A_PASS items or
    CHARACTERS_A_PASS characters is looked up in several passes one after the other,
    each of which writes what it finds, so that only one pass's items are in memory;
    the findings are then joined to the documents by a digest of the text.
    """
    python_workers_import_logtally(docs.sparkSession)
    items = benchmark.select(F.col(id_col).cast("long"), F.col(item_col)).filter(F.col(item_col).isNotNull())
    n, characters = items.agg(F.count(F.lit(1)), F.coalesce(F.sum(F.length(item_col)), F.lit(0))).first()
    passes = max(1, -(-n // ITEMS_A_PASS), -(-characters // CHARACTERS_A_PASS))

    def found(k: int):
        part = items.filter(F.pmod(F.xxhash64(*items.columns), F.lit(passes)) == k).collect()
        return _finder(ItemIndex([tuple(row) for row in part], similarity))(F.col(text_col))

    if passes == 1:
        return docs.withColumn(column, found(0))
    digest = F.sha2(F.col(text_col).cast("binary"), 256)
    parts = [saved(docs.select(digest.alias("_text"), found(k).alias("_found")).filter(F.size("_found") > 0).dropDuplicates(["_text"]), "leaks") for k in range(passes)]
    together = reduce(DataFrame.union, parts).groupBy("_text").agg(F.flatten(F.collect_list("_found")).alias("_found"))
    return docs.join(together, digest == F.col("_text"), "left").withColumn(column, F.coalesce("_found", F.array().cast(FOUND))).drop("_text", "_found")


def benchmark_leaks(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", **options) -> DataFrame:
    """One row per document and benchmark item that it holds: (id, item_id, similarity, first_word, n_words)."""
    return with_leaks(docs, benchmark, **options).select(id_col, F.inline("leaks"))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """``docs`` without the rows that hold a benchmark item, all columns unchanged."""
    return with_leaks(docs, benchmark, column="_leaks", **options).filter(F.size("_leaks") == 0).drop("_leaks")
