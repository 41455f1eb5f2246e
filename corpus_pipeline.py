"""From raw documents to training shards: the corpus operators in the order in which a corpus is prepared.

Each stage takes (spark, docs, tables_dir) and returns a table that is written
before the next stage reads it, so a failed stage is repeated alone.  All stages
but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from logtally.llm import decontamination, languages, mixing, near_duplicates, sharding
from logtally.llm.work import WorkingTables
from logtally.tables import read_table


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents without a letter, as they are in no language; a text in any language stays, also if no document has a label."""
    return languages.drop_unidentified(docs, languages.learn_languages(docs))


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near-identical texts."""
    return near_duplicates.drop_near_duplicates(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold an item of the benchmark."""
    return decontamination.drop_contaminated(docs, read_table(spark, tables_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Take documents of each source as often as its weight asks for; some are repeated."""
    return mixing.mix_sources(docs)


def assign_shards(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Place every document on a training shard."""
    return sharding.assign_shards(docs)


STAGES = [
    ("language ID", keep_known_languages),
    ("near-duplicates", keep_one_of_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("source mix", mix_sources),
    ("sharding", assign_shards),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Prepare the ``documents`` of a folder of tables, stage by stage; a stage's table goes once the next one is written."""
    docs, before = read_table(spark, tables_dir, "documents"), WorkingTables()
    for name, stage in STAGES:
        now = WorkingTables()
        docs = now.saved(stage(spark, docs, tables_dir), name.replace(" ", "-"))
        before.delete()
        before = now
    return docs
