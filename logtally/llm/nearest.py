"""Approximate nearest neighbours by largest inner product, from one small-world graph per shard.

Equal vectors are indexed once with their smallest ids, as no result can hold
others.  The distinct vectors are dealt out to shards of bounded size by hash; each
shard is one row of the index table, with its vectors and the graph's levels as
flat arrays.  Queries are cut into blocks of bounded size, every block meets every
shard in a task of its own, and the nearest of all shards are merged.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logtally.llm import graph_index
from logtally.llm.work import saved
from logtally.session import python_workers_import_logtally

SHARD_VECTORS = 8_000
QUERY_BLOCK = 16_000  # queries that meet a shard at a time
BREADTH = 160  # candidates that a search keeps; more find more and take longer

_INDEX = "shard long, ids array<long>, ends array<long>, vectors binary, levels array<binary>"


def usable_vectors(rows: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """(id, vector) of the rows whose vector is not null, not zero and has only finite components."""
    vector = F.col(vector_col).cast("array<double>")
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return rows.select(F.col(id_col).cast("long").alias("id"), vector.alias("vector")).filter(finite & F.exists("vector", lambda x: x != 0))


def _stack(vectors, width: int) -> np.ndarray:
    """Vectors as rows; shorter ones continue with zeros."""
    stacked = np.zeros((len(vectors), width))
    for row, vector in zip(stacked, vectors):
        row[: len(vector)] = vector
    return stacked


def build_index(vectors: DataFrame, k: int, shard_vectors: int = SHARD_VECTORS) -> DataFrame:
    """The index table of (id, vector), good for the ``k`` nearest: one row per shard."""
    python_workers_import_logtally(vectors.sparkSession)
    order = Window.partitionBy("vector").orderBy("id")
    smallest = vectors.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k + 1)  # one more, as a query leaves itself out
    distinct = saved(smallest.groupBy("vector").agg(F.sort_array(F.collect_list("id")).alias("ids")), "vectors")
    n, width, norm = distinct.agg(F.count(F.lit(1)), F.max(F.size("vector")), F.max(F.aggregate("vector", F.lit(0.0), lambda s, x: s + x * x))).first()
    shards = max(1, -(-n // shard_vectors))

    def build(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sample(frac=1, random_state=0) if len(group) else group
        rows = _stack(group.vector, width)
        # One more component gives all vectors the same length, so that the largest inner product is also the nearest.
        rest = np.sqrt(np.maximum(norm - (rows**2).sum(axis=1), 0))
        levels = graph_index.build((np.column_stack([rows, rest]) / np.sqrt(norm)).astype(np.float32))
        return pd.DataFrame([{"shard": int(group.shard.iloc[0]), "ids": np.concatenate(group.ids.values), "ends": np.cumsum(group.ids.map(len)).values, "vectors": rows.tobytes(), "levels": [level.tobytes() for level in levels]}])

    dealt = distinct.withColumn("shard", F.pmod(F.xxhash64("vector"), F.lit(shards)))
    return saved(dealt.groupBy("shard").applyInPandas(build, _INDEX), "graphs")


def _search(index: Iterator[pd.DataFrame], query_ids: np.ndarray, queries: np.ndarray, k: int, breadth: int) -> Iterator[pd.DataFrame]:
    width = queries.shape[1]
    for shard in (row for batch in index for row in batch.itertuples()):
        vectors = np.frombuffer(shard.vectors).reshape(-1, width)
        levels = [np.frombuffer(level, np.int32).reshape(-1, 2 * graph_index.LINKS) for level in shard.levels]
        norms = (vectors**2).sum(axis=1)
        long = np.column_stack([vectors, np.sqrt(np.maximum(norms.max() - norms, 0))]).astype(np.float32)
        wanted = np.column_stack([queries, np.zeros(len(queries))]).astype(np.float32)
        places, _ = graph_index.search(long, levels, wanted, max(breadth, k + 1))
        ids, ends = np.asarray(shard.ids), np.asarray(shard.ends)
        starts = np.concatenate(([0], ends[:-1]))
        found = []
        for query_id, query, near in zip(query_ids, queries, places):
            near = near[near >= 0]
            scores = vectors[near] @ query
            counts = (ends - starts)[near]
            same = np.repeat(starts[near] - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
            rows, scores = ids[same], np.repeat(scores, counts)
            rows, scores = rows[rows != query_id], scores[rows != query_id]
            first = np.lexsort((rows, -scores))[:k]
            found.append(pd.DataFrame({"query_id": query_id, "id": rows[first], "score": scores[first]}))
        yield pd.concat(found) if found else pd.DataFrame({"query_id": [], "id": [], "score": []})


def search_index(index: DataFrame, queries: DataFrame, k: int, breadth: int = BREADTH, block: int = QUERY_BLOCK) -> DataFrame:
    """(query_id, rank, id, score): the ``k`` nearest found of each query (id, vector), without the query's own id."""
    python_workers_import_logtally(index.sparkSession)
    schema = "query_id long, id long, score double"
    schema = "query_id long, id long, score double"
    width, last = index.agg(F.max(F.length("vectors") / 8 / F.size("ends")).cast("int"), F.max("shard")).first()
    if width is None:
        return index.sparkSession.createDataFrame([], "query_id long, rank int, id long, score double")
    blocks = max(1, -(-queries.count() // block))

    def search(shards: pd.DataFrame, wanted: pd.DataFrame) -> pd.DataFrame:
        if not len(shards) or not len(wanted):
            return pd.DataFrame({"query_id": [], "id": [], "score": []})
        return pd.concat(_search(iter([shards]), wanted.id.values, _stack([v[:width] for v in wanted.vector], width), k, breadth))

    meeting = ["shard", "block"]
    asked = queries.withColumns({"block": F.pmod(F.xxhash64("id"), F.lit(blocks)), "shard": F.explode(F.sequence(F.lit(0), F.lit(last)))})
    searched = index.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    by = lambda rows: rows.withColumns({c: F.col(c).cast("long") for c in meeting}).groupBy(*meeting)
    found = by(searched).cogroup(by(asked)).applyInPandas(search, schema)
    nearest = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(nearest)).filter(F.col("rank") <= k).select("query_id", "rank", "id", "score")


def nearest_neighbours(rows: DataFrame, queries: DataFrame, k: int = 20, id_col: str = "vec_id", vector_col: str = "embedding", **options) -> DataFrame:
    """(query_id, rank, id, score) of the ``k`` rows with the largest inner product found for each query.

    ``queries`` has the same columns as ``rows``, whose ids must be unique.  A
    query's own id is no neighbour of it; equal scores go to the smaller id.
    Scores are computed in double precision from the vectors as given.  Vectors
    that are null, zero or hold a null or non-finite component take no part;
    shorter vectors count as continued with zeros.
    """
    index = build_index(usable_vectors(rows, id_col, vector_col), k)
    found = search_index(index, usable_vectors(queries, id_col, vector_col), k, **options)
    return found.withColumnRenamed("id", id_col)
