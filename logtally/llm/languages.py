"""Identifying the language of texts with a string kernel.

Two texts are as similar as their sets of character n-grams of one to four
characters overlap (a blended-spectrum presence kernel, normalised by the sizes of
both sets).  A text is compared with a few landmark texts of each language, which
span the Nystroem approximation of the kernel, and one kernel ridge regression per
language turns the similarities into scores.  Learning takes a bounded sample of
labelled texts.  Scoring is two matrix products, of the texts' n-gram sets with the
landmarks' and of the similarities with the regressions' weights; as the order of
products is free, the two constant matrices are multiplied once, and a batch of
texts only with their small product.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logtally.session import python_workers_import_logtally

LONGEST_GRAM = 4
FEATURES = 1 << 16  # n-grams are hashed to so many features
LANDMARKS = 24  # of each language
SAMPLE = 240  # labelled texts of each language to learn from, landmarks included
RIDGE = 1e-2
UNKNOWN = "und"

_RANDOM = np.random.Generator(np.random.PCG64(11))
_MULTIPLIERS = _RANDOM.integers(0, 2**31, LONGEST_GRAM, dtype=np.uint32) * np.uint32(2) + np.uint32(1)


def gram_set(text: str) -> np.ndarray:
    """The features of all n-grams of a text in lower case, each once, however long the text."""
    characters = np.frombuffer(f" {text.lower()} ".encode("utf-32-le", "surrogatepass"), np.uint32)
    present = np.zeros(FEATURES, bool)
    gram = np.zeros(len(characters), np.uint32)
    for n in range(min(LONGEST_GRAM, len(characters))):
        gram = (gram[: len(characters) - n] + characters[n:] + np.uint32(n + 1)) * _MULTIPLIERS[n]
        gram ^= gram >> np.uint32(15)
        present[(gram * np.uint32(0x9E3779B1)) >> np.uint32(16)] = True
    return np.flatnonzero(present)


def similarities(sets: list[np.ndarray], landmarks: np.ndarray) -> np.ndarray:
    """Kernel values of texts (their n-gram sets) with landmarks (a column of 0 and 1 each, over its norm), or sums of such values."""
    return np.stack([landmarks[grams].sum(axis=0) / np.sqrt(len(grams)) for grams in sets])


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]
    weights: np.ndarray  # features x languages: the landmarks' n-grams times the regressions' weights

    def predict(self, texts: list[str | None]) -> list[tuple[str, float]]:
        """(language, score from 0 to 1) of each text; UNKNOWN and 0 for null."""
        found = [(UNKNOWN, 0.0)] * len(texts)
        known = [i for i, text in enumerate(texts) if text is not None] if self.languages else []
        for at in range(0, len(known), 64):
            rows = known[at : at + 64]
            scores = similarities([gram_set(texts[i]) for i in rows], self.weights)
            best = scores.argmax(axis=1)
            for i, k, score in zip(rows, best, np.clip(scores[np.arange(len(rows)), best], 0, 1)):
                found[i] = (self.languages[k], float(score))
        return found


def lettered(text):
    """The text, or null if it has no letter."""
    return F.when(text.rlike(r"\p{L}"), text)


def learn_languages(labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang") -> LanguageModel:
    """A model of the languages of ``labelled``.

    Rows without a language or without a letter are ignored.  Of each language at
    most SAMPLE texts are used, chosen by a hash of their ids; only their n-gram
    sets, at most FEATURES bits each, come to the driver.  No labelled text at all
    gives a model that knows no language.
    """
    python_workers_import_logtally(labelled.sparkSession)
    usable = labelled.select(F.col(id_col).alias("id"), F.col(lang_col).alias("lang"), lettered(F.col(text_col)).alias("text")).filter("text is not null and lang is not null")
    order = Window.partitionBy("lang").orderBy(F.xxhash64("id"), "id")
    chosen = usable.select("id", "lang").withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= SAMPLE)

    @F.arrow_udf("binary")
    def bits(texts: pa.Array) -> pa.Array:
        rows = np.zeros((len(texts), FEATURES), bool)
        for i, text in enumerate(texts):
            rows[i, gram_set(text.as_py())] = True
        return pa.array([row.tobytes() for row in np.packbits(rows, axis=1)], pa.binary())

    sample = usable.join(F.broadcast(chosen), ["id", "lang"]).select("lang", "rank", bits("text").alias("grams")).dropDuplicates(["lang", "rank"]).orderBy("lang", "rank").collect()
    if not sample:
        return LanguageModel([], np.zeros((FEATURES, 0), np.float32))
    languages = sorted({row.lang for row in sample})
    sets = [np.flatnonzero(np.unpackbits(np.frombuffer(row.grams, np.uint8))) for row in sample]
    centres = [i for i, row in enumerate(sample) if row["rank"] <= LANDMARKS]
    landmarks = np.zeros((FEATURES, len(centres)), np.float32)
    for column, i in enumerate(centres):
        landmarks[sets[i], column] = 1 / np.sqrt(len(sets[i]))
    values, vectors = np.linalg.eigh(similarities([sets[i] for i in centres], landmarks).astype(np.float64))
    keep = values > 1e-6 * values[-1]
    project = vectors[:, keep] / np.sqrt(values[keep])
    mapped = similarities(sets, landmarks) @ project
    is_language = np.array([[row.lang == lang for lang in languages] for row in sample], float)
    weight = 1 / (is_language @ is_language.sum(axis=0))[:, None]  # languages of few texts count as much as others
    fitted = np.linalg.solve(mapped.T @ (weight * mapped) + RIDGE * np.eye(mapped.shape[1]) / len(sample), mapped.T @ (weight * is_language))
    return LanguageModel(languages, (landmarks @ (project @ fitted)).astype(np.float32))


def _with_found(docs: DataFrame, model: LanguageModel, text_col: str) -> DataFrame:
    """``docs`` with the struct ``_found`` (lang, score)."""
    python_workers_import_logtally(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)
    kind = pa.struct([("lang", pa.string()), ("score", pa.float64())])

    @F.arrow_udf("lang string, score double")
    def predict(texts: pa.Array) -> pa.Array:
        found = []
        for at in range(0, len(texts), 64):
            found += shared.value.predict(texts.slice(at, 64).to_pylist())
        return pa.array([{"lang": lang, "score": score} for lang, score in found], kind)

    return docs.withColumn("_found", predict(lettered(F.col(text_col))))


def identify_language(docs: DataFrame, model: LanguageModel, text_col: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score`` (0 to 1), from the whole text alone.

    Null texts and texts without a letter get ``und`` and 0.  Existing columns of
    these names are replaced.  Documents are read in place and never shuffled.
    """
    rest = [F.col(f"`{c}`") for c in docs.columns if c not in ("lang_pred", "score")]
    return _with_found(docs, model, text_col).select(*rest, F.col("_found.lang").alias("lang_pred"), F.col("_found.score").alias("score"))


def drop_unidentified(docs: DataFrame, model: LanguageModel, text_col: str = "text") -> DataFrame:
    """``docs`` without the rows whose language is ``und``, all columns unchanged.

    These are null texts and texts without a letter: any other text counts as the
    most similar language, however low its score.  A model that knows no language
    says nothing about texts with letters, so those stay.
    """
    if not model.languages:
        return docs.filter(lettered(F.col(text_col)).isNotNull())
    return _with_found(docs, model, text_col).filter(F.col("_found.lang") != UNKNOWN).drop("_found")
