"""The corpus jobs over a folder of tables: ``documents``, ``pages``, ``benchmark`` and ``embeddings`` as Parquet."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logtally.llm import centroids, decontamination, infilling, languages, licenses, mixing, near_duplicates, nearest, sharding, surrogates, token_files, url_filter, warc
from logtally.session import new_work_dir
from logtally.tables import read_table


def license_notices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every licence notice in the documents: (doc_id, license, containment, first_word, n_words)."""
    return licenses.license_notices(read_table(spark, tables_dir, "documents"))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often a mix of one and a half times the corpus takes each document, sources weighing 3, 1 and 2 in turn."""
    return mixing.copies_to_take(read_table(spark, tables_dir, "documents"))


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark items found in documents: (doc_id, item_id, similarity, first_word, n_words)."""
    return decontamination.benchmark_leaks(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document: (doc_id, held_out, lang_pred, score).

    A third of the documents, by a checksum of their id, is held out from
    learning, so that comparing ``lang_pred`` with their labels measures accuracy.
    """
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text", "lang", (F.crc32(F.col("doc_id").cast("string")) % 3 == 1).alias("held_out"))
    model = languages.learn_languages(docs.filter("not held_out"))
    return languages.identify_language(docs, model).select("doc_id", "held_out", "lang_pred", "score")


def web_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The pages archived with each payload stored once, as read back from the archives."""
    path = new_work_dir(spark, "archives")
    warc.write_archives(read_table(spark, tables_dir, "pages"), path)
    return warc.read_archives(spark, path).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of near-identical texts that each document belongs to: (doc_id, n_shingles, component_id, kept)."""
    return near_duplicates.near_duplicates(read_table(spark, tables_dir, "documents"), percent=85)


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The shard, of 64, that each document is placed on: (doc_id, slot, shard)."""
    return sharding.assign_shards(read_table(spark, tables_dir, "documents").select("doc_id"))


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether to allow or block each page by its URL: (page_id, host, path, rule, block_score, verdict)."""
    return url_filter.judge_urls(read_table(spark, tables_dir, "pages").select("page_id", "url")).drop("url")


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one, by id: (query_id, rank, vec_id, score)."""
    rows = read_table(spark, tables_dir, "embeddings")
    return nearest.nearest_neighbours(rows, rows.filter("vec_id % 20 = 0"), k=20)


def documents_without_personal_data(spark: SparkSession, tables_dir: str, key: bytes = b"logtally") -> DataFrame:
    """Every document with surrogates for personal data: (doc_id, text, replaced).  Use a secret key for real data."""
    return surrogates.replace_personal_data(read_table(spark, tables_dir, "documents").select("doc_id", "text"), key)


def infilling_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document cut into prefix, middle and suffix at line ends: its form, the lengths, and digests of the output and of the text rebuilt from it."""
    cut = infilling.fill_in_middle(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    restored = infilling.restored_text(F.col("infill.output"), F.col("infill.form"))
    return cut.select(
        "doc_id", "infill.n", "infill.form", "infill.prefix_chars", "infill.middle_chars", F.sha2("infill.output", 256).alias("output_sha256"), F.sha2(restored, 256).alias("restored_sha256")
    )


def embedding_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The nearest of eight centroids of every embedding, with how tight each cluster is."""
    return centroids.with_inertia(*centroids.centroid_clusters(read_table(spark, tables_dir, "embeddings")))


def tokenized_documents(spark: SparkSession, tables_dir: str, tokenizer_path: str | None = None) -> DataFrame:
    """Every document's place among all token ids, as read back from the token files written for them."""
    path = new_work_dir(spark, "token-files")
    token_files.write_token_files(read_table(spark, tables_dir, "documents"), path, tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return token_files.read_token_files(spark, path)
