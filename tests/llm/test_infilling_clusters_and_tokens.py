"""Texts cut for infilling, centroid clusters and token files, on small tables made up for the tests."""

from __future__ import annotations

import hashlib
import os
import random
import re
import zlib

import numpy as np
import pytest

from logtally.llm import centroids, infilling, queries, token_files
from logtally.llm.wavelet import WaveletMatrix

DOCS = "doc_id long, text string, infill string, id string"
TEXTS = {
    1: "one\ntwo\nthree", 2: "one\ntwo\n", 3: "\n\n\n", 4: "", 5: None, 6: "a <S> b\nc", 7: "é\n𝄞𝄞\r\n x\n", 8: "single", 9: "\n", 10: "line of text\n" * 20_000 + "end", 11: "a\x00b\n\x1c c  d   e f\n<|endoftext|>",
}


def table(spark, texts: dict):
    """Documents with extra columns whose names operators also use."""
    return spark.createDataFrame([(i, t, "x", "y") for i, t in texts.items()], DOCS)


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def cut_by_hand(doc_id: int, text: str | None, pattern: str, percent: int = 100) -> tuple:
    text = text or ""
    units = re.findall(pattern, text)
    draws = [int(sha(f"7:{doc_id}")[i : i + 8], 16) for i in range(0, 32, 8)]
    a, b = sorted(d % (len(units) + 1) for d in draws[:2])
    prefix, middle, suffix = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
    if not text or any(s in text for s in infilling.SENTINELS) or draws[2] % 100 >= percent:
        return len(units), "plain", None, None, text
    if draws[3] % 100 < 50:
        return len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


@pytest.mark.parametrize("unit, pattern", [("line", r"[^\n]*\n|[^\n]+"), ("word", r"[^ \t\n\v\f\r]*[ \t\n\v\f\r]|[^ \t\n\v\f\r]+"), ("sentence", r"[^\n.!?。！？]*[\n.!?。！？]|[^\n.!?。！？]+")])
def test_texts_are_cut_between_units_and_restored(spark, unit, pattern):
    rng = random.Random(3)
    texts = TEXTS | {i: "".join(rng.choices("ab.é \n", k=rng.randint(0, 60))) for i in range(100, 400)}
    cut = infilling.fill_in_middle(table(spark, texts), unit=unit, percent=80)
    rows = cut.withColumn("restored", infilling.restored_text(cut.infill.output, cut.infill.form)).collect()
    assert cut.columns == DOCS.replace(",", "").split()[::2] and len(rows) == len(texts)
    for r in rows:
        assert tuple(r.infill) == cut_by_hand(r.doc_id, texts[r.doc_id], pattern, 80), r.doc_id
        assert r.restored == (texts[r.doc_id] or "")
    assert {r.infill.form for r in rows} == {"plain", "psm", "spm"}
    assert infilling.fill_in_middle(table(spark, texts).limit(0)).count() == 0


def test_infilling_query_covers_all_documents(spark, tmp_path):
    table(spark, TEXTS).write.parquet(f"{tmp_path}/documents.parquet")
    rows = queries.infilling_texts(spark, str(tmp_path)).collect()
    for r in rows:
        n, form, prefix, middle, output = cut_by_hand(r.doc_id, TEXTS[r.doc_id], r"[^\n]*\n|[^\n]+")
        assert tuple(r) == (r.doc_id, n, form, prefix, middle, sha(output), sha(TEXTS[r.doc_id] or ""))
    assert len(rows) == len(TEXTS)


def test_wavelet_matrix_counts_and_finds():
    values = np.random.default_rng(1).integers(0, 50, 5_000).astype(np.uint16)
    matrix = WaveletMatrix.of(values, 6)
    at = np.array([0, 1, 63, 64, 65, 4_999])
    assert (matrix.values(at) == values[at]).all()
    for value in (0, 7, 49, 50, 63, 64):
        assert [int(x) for x in matrix.rank(value, np.append(at, 5_000))] == [int((values[:i] == value).sum()) for i in [*at, 5_000]]
        assert (matrix.find(value) == np.flatnonzero(values == value)).all()


def clusters_by_hand(vectors: dict[int, list[float]], k: int = 8, rounds: int = 10):
    ids = sorted(vectors, key=lambda i: sha(f"3:{i}"))
    points = {i: [int(np.floor(1024 * float(x))) for x in v] for i, v in vectors.items()}
    centers = [points[i] for i in ids[:k]]
    nearest = lambda p: min((sum((a - b) ** 2 for a, b in zip(p, c)), n) for n, c in enumerate(centers))
    for _ in range(rounds):
        own = [[p for p in points.values() if nearest(p)[1] == n] for n in range(len(centers))]
        centers = [[sum(x) // len(ps) for x in zip(*ps)] if ps else c for ps, c in zip(own, centers)]
    return {i: nearest(p) for i, p in points.items()}, centers


def test_clusters_equal_brute_force(spark, tmp_path):
    rng = np.random.default_rng(2)
    vectors = {i: v.astype(np.float32).tolist() for i, v in enumerate(rng.normal(size=(300, 64)) * 0.2 + np.repeat(rng.normal(size=(12, 64)), 25, axis=0))}
    vectors |= {i: vectors[0] for i in range(1000, 1100)} | {2000: [0.0] * 64}  # one very common vector
    odd = {3000: None, 3001: [1.0] * 63, 3002: [float("nan")] * 64, 3003: [None] * 64, 3004: [float("inf")] * 64, 3005: []}
    rows = spark.createDataFrame([(i, v, "x", 1.5) for i, v in (vectors | odd).items()], "vec_id long, embedding array<float>, cluster string, distance double")
    rows.write.parquet(f"{tmp_path}/embeddings.parquet")
    want, centers = clusters_by_hand(vectors)
    found = queries.embedding_clusters(spark, str(tmp_path)).collect()
    assert {r.vec_id: (r.distance, r.cluster) for r in found} == want and len(found) == len(want)
    for r in found:
        assert r.inertia == sum(d for d, _ in want.values()) and r.cluster_inertia == sum(d for d, c in want.values() if c == r.cluster)
        assert r.centroid_sha256 == sha(",".join(map(str, centers[r.cluster])))
    few = rows.filter("vec_id IN (0, 5, 3000)")
    assert {r.vec_id: r.distance for r in centroids.centroid_clusters(few)[0].collect()} == {0: 0, 5: 0}
    assert centroids.with_inertia(*centroids.centroid_clusters(rows.limit(0))).count() == 0


def test_pivots_rule_out_only_farther_centroids():
    rng = np.random.default_rng(4)
    points, centers = rng.integers(-40, 40, (2_000, 3)), rng.integers(-40, 40, (30, 3))
    pivots = centroids.choose_pivots(points[:50], 6)
    to_pivots = np.sqrt(np.column_stack([((points - p) ** 2).sum(axis=1) for p in pivots]))
    distances = ((points[:, None] - centers[None]) ** 2).sum(axis=2)
    cluster, distance = centroids.assign(points, to_pivots, centers, pivots)
    assert (cluster == distances.argmin(axis=1)).all() and (distance == distances.min(axis=1)).all()


@pytest.fixture(scope="module")
def tokenizer_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_words_give_the_tokens_of_the_whole_text(name, monkeypatch):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    with open(path, encoding="utf-8") as file:
        encoder = token_files.Encoder(file.read())
    whole = Tokenizer.from_file(path)
    whole.encode_special_tokens = True
    rng = random.Random(6)
    pieces = ["a", "don't", "I'll", "Ü", "я", " ", "  ", "\n", "\t", "\r\n", "\x1c", "\x1f", "\x85", "\xa0", "\u2028", "\u200b", "\u180e", "\ufeff", "12", "²", "Ⅷ", "é", "e\u0301", "中文", "<|endoftext|>", ".", "...", "…", ",", "'", "𝄞", "\x00", "ſ"]
    texts = [*(t or "" for t in TEXTS.values()), *("".join(rng.choices(pieces, k=rng.randint(1, 12))) for _ in range(5_000))]
    monkeypatch.setattr(token_files, "_PART_CHARACTERS", 30_000)
    for text, tokens in zip(texts, encoder(texts[:600]) + encoder(texts[600:])):
        assert np.frombuffer(tokens, "<u4").tolist() == whole.encode(text, add_special_tokens=False).ids, repr(text[:80])


def test_plain_words_go_straight_to_the_model(tokenizer_path, monkeypatch):
    with open(tokenizer_path, encoding="utf-8") as file:
        encoder = token_files.Encoder(file.read())
    split, encode = [], encoder._encode
    monkeypatch.setattr(encoder, "_encode", lambda texts: encode(split.extend(texts) or texts))
    text = "Größe matters, она said.\nDon't ask  why 12 times"
    assert encoder([text]) == list(encode([text]))
    assert {piece.strip() for piece in split} <= {"", ",", ".", "Don't", "12"}


def test_token_files_answer_without_being_decoded(spark, tmp_path, tokenizer_path):
    from tokenizers import Tokenizer

    whole = Tokenizer.from_file(tokenizer_path)
    whole.encode_special_tokens = True
    texts = TEXTS | {i: f"document {i} of many\n" * (i % 7) for i in range(100, 200)}
    want, start = {}, 0
    for i in sorted(texts):
        ids = [*whole.encode(texts[i] or "", add_special_tokens=False).ids, 0]
        want[i] = (start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()), ids)
        start += len(ids)
    token_files.write_token_files(table(spark, texts).repartition(5), f"{tmp_path}/tokens", tokenizer_path, file_tokens=300)
    rows = token_files.read_token_files(spark, f"{tmp_path}/tokens").collect()
    assert {r.doc_id: (r.start, r.n_tokens, r.ids_crc32) for r in rows} == {i: w[:3] for i, w in want.items()}
    seen, files = [], [f for f in sorted(os.listdir(f"{tmp_path}/tokens")) if f.startswith("part-")]
    assert len(files) > 2
    for name in files:
        with open(f"{tmp_path}/tokens/{name}", "rb") as data:
            file = token_files.TokenFile(data.read())
        tokens = file.tokens()
        assert tokens.tolist() == [t for i in file.doc_ids for t in want[i][3]]
        seen += file.doc_ids
        at = np.random.default_rng(0).integers(0, file.n, 50)
        assert (file.matrix.values(at) == tokens[at]).all()
        token = int(tokens[file.n // 2])
        assert (file.matrix.find(token)[:2000] == np.flatnonzero(tokens == token)[:2000]).all() and file.matrix.rank(token, file.n) == (tokens == token).sum()
    assert seen == sorted(texts)


def test_tokens_of_repeated_missing_and_no_rows(spark, tmp_path, tokenizer_path):
    rows = [(5, "b"), (5, "b"), (None, "a"), (None, None), (2, "")]
    docs = spark.createDataFrame([(i, t, "x", "y") for i, t in rows], DOCS)
    token_files.write_token_files(docs, f"{tmp_path}/odd", tokenizer_path)
    found = sorted(((r.start, r.doc_id, r.n_tokens) for r in token_files.read_token_files(spark, f"{tmp_path}/odd").collect()))
    assert [(i, n) for _, i, n in found] in ([(None, 1), (None, 2), (2, 1), (5, 2), (5, 2)], [(None, 2), (None, 1), (2, 1), (5, 2), (5, 2)])
    token_files.write_token_files(docs.limit(0), f"{tmp_path}/none", tokenizer_path)
    assert token_files.read_token_files(spark, f"{tmp_path}/none").count() == 0
