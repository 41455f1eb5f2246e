"""Mixing the sources of a corpus in given proportions by systematic sampling.

A source that is to give ``target`` words out of its ``size`` needs each of its
documents ``target / size`` times on average.  The documents of a source are put
in order of size, these expected copies are summed up along the order from one
random offset, and a document is taken once for every whole number that its
stretch of the sum crosses.  Neighbours in the order are of like size, so the
words taken stay close to the target for any offset.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logtally.llm.work import saved

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (3, 1, 2)
_ROW_BITS = 33  # monotonically_increasing_id: the partition above, the row below


def numbered(rows: DataFrame, *order) -> DataFrame:
    """``rows`` with ``place``, their position from 0 in ``order``, which must leave no ties.

    Rows are sorted in ranges, so one large group is spread over many tasks; a
    row's place is its range's offset plus its position within the range.
    """
    ranged = saved(rows.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("row", F.monotonically_increasing_id()), "numbered")
    part = F.shiftright("row", _ROW_BITS)
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = ranged.groupBy(part.alias("part")).agg(F.count(F.lit(1)).alias("n")).select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("offset"))
    within = F.col("row").bitwiseAND(F.lit((1 << _ROW_BITS) - 1))
    return ranged.withColumn("part", part).join(F.broadcast(offsets), "part").withColumn("place", F.col("offset") + within).drop("part", "offset", "row")


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, share: float = 1.5, most: float = 2.0) -> DataFrame:
    """``sizes`` (source, source_size, ...) with ``target``: what each source is to give.

    ``share`` times the total is dealt out by weight; the weights go round the
    sources in order of code point, null last.  No source gives more than
    ``most`` times its size; what that leaves over is dealt out again by weight
    among the others until no source is above its limit.
    """
    ordered = numbered(sizes, F.col("source").isNull(), F.col("source"))
    weight = F.element_at(F.array(*map(F.lit, map(float, weights))), (F.col("place") % len(weights) + 1).cast("int"))
    dealt = saved(ordered.select(*sizes.columns, weight.alias("weight"), (F.col("source_size") * most).alias("limit")), "weights")
    total = (dealt.agg(F.sum("source_size")).first()[0] or 0) * share
    per_weight, full = 0.0, -1
    while True:  # each pass finds more sources at their limit, or ends
        at_limit = F.col("limit") <= F.col("weight") * per_weight
        row = dealt.agg(F.count_if(at_limit), F.sum(F.when(at_limit, F.col("limit"))), F.sum(F.when(~at_limit, F.col("weight")))).first()
        if row[0] == full or not row[2]:
            break
        full, per_weight = row[0], (total - (row[1] or 0)) / row[2]
    return dealt.withColumn("target", F.least("limit", F.col("weight") * per_weight)).drop("weight", "limit")


def copies_to_take(docs: DataFrame, seed: int = 0, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source", **shares) -> DataFrame:
    """(id, size, source_size, target, copies, taken) for every row of ``docs``.

    ``size`` is the number of words (null text: 0), ``copies`` how often the mix
    takes the document and ``taken`` the words this gives.  A null source is a
    source of its own.  Ids may repeat; the same input and seed give the same
    mix.  A source without words gives nothing.
    """
    sized = docs.select(F.col(id_col).alias("id"), F.col(source_col).alias("source"), F.coalesce(F.regexp_count(text_col, F.lit(WORD)), F.lit(0)).cast("long").alias("size"))
    placed = saved(numbered(saved(sized, "sizes"), F.col("source").isNull(), F.col("source"), F.col("size"), F.xxhash64("id", F.lit(seed)), F.col("id")), "places")
    sources = placed.groupBy("source").agg(F.sum("size").alias("source_size"), F.min("place").alias("first"))
    targets = saved(source_targets(sources, **shares), "targets").withColumnRenamed("source", "of")
    crossed = lambda rank: F.floor(rank * (F.col("target") / F.col("source_size")) + offset)
    offset = F.pmod(F.xxhash64("source", F.lit(seed)), F.lit(1 << 20)) / float(1 << 20)
    rank = F.col("place") - F.col("first")
    mixed = placed.join(targets, F.col("source").eqNullSafe(F.col("of")))
    copies = F.when(F.col("source_size") > 0, crossed(rank + 1) - crossed(rank)).otherwise(0).cast("int")
    return mixed.withColumn("copies", copies).select(F.col("id").alias(id_col), "size", "source_size", "target", "copies", (F.col("copies") * F.col("size")).alias("taken"))


def mix_sources(docs: DataFrame, seed: int = 0, id_col: str = "doc_id", **options) -> DataFrame:
    """The mixed corpus: ``docs`` with each row as often as the mix takes its id, all columns unchanged.

    Ids should be unique; of rows that share an id, each is taken as often as
    the copies of that id say on average, rounded up.
    """
    copies = copies_to_take(docs, seed, id_col, **options).groupBy(F.col(id_col).alias("_taken_id")).agg(F.ceil(F.avg("copies")).cast("int").alias("_copies"))
    taken = docs.join(copies.filter("_copies > 0"), F.col(id_col).eqNullSafe(F.col("_taken_id")))
    return taken.withColumn("_copy", F.explode(F.sequence(F.lit(1), "_copies"))).select(docs.columns)
