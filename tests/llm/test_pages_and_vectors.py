"""Archives, URL verdicts and vector search, on small tables made up for the tests."""

from __future__ import annotations

import base64
import gzip
import hashlib
import zlib
from pathlib import Path

import numpy as np
from pyspark.sql import functions as F

from logtally.llm import nearest, url_filter, warc


def test_archives_round_trip(spark, scratch):
    pages = [
        (3, "http://a.example/x y\n", "<p>é</p>"), (1, "http://b.example/", "<p>é</p>"), (2, None, None), (4, "", ""),
        (5, "http://c.example", "WARC/1.1\r\n\r\nbroken\r\n\r\n"), (6, "http://d.example", "x" * 300_000), (7, "u", "<p>é</p>"),
    ]
    path = f"{scratch}/archives"
    warc.write_archives(spark.createDataFrame([(*p, "x") for p in pages], "page_id long, url string, html string, digest string"), path)
    rows = {r.page_id: r for r in warc.read_archives(spark, path).collect()}
    assert len(rows) == len(pages)
    for page_id, _, html in pages:
        data = (html or "").encode()
        assert rows[page_id].payload_bytes == len(data)
        assert rows[page_id].payload_digest == base64.b32encode(hashlib.sha1(data).digest()).decode()
        assert rows[page_id].payload in (None, data.decode())
    assert {i: r.refers_to for i, r in rows.items() if r.record_type == "revisit"} == {3: 1, 7: 1, 4: 2}
    warc.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"), f"{scratch}/long", min_bytes=9)
    assert {r.record_type for r in warc.read_archives(spark, f"{scratch}/long").collect() if r.payload_bytes < 9} == {"response"}


def test_pages_that_share_an_id_keep_their_payloads(spark, scratch):
    pages = [(1, "a"), (2, "a"), (2, "b"), (2, "b"), (None, "a"), (None, "c"), (3, "c"), (4, "c")]
    warc.write_archives(spark.createDataFrame([(i, "u", t) for i, t in pages], "page_id long, url string, html string"), f"{scratch}/repeated")
    rows = [(r.page_id, r.payload, r.refers_to) for r in warc.read_archives(spark, f"{scratch}/repeated").collect()]
    want = [(1, "a", None), (2, None, 1), (2, "b", None), (2, "b", None), (None, "a", None), (None, "c", None), (3, "c", None), (4, None, 3)]
    assert sorted(rows, key=str) == sorted(want, key=str)


def test_a_record_is_read_alone_by_its_offset(spark, scratch):
    rng = np.random.default_rng(3)
    texts = {i: bytes(rng.integers(97, 123, 3_000, dtype=np.uint8)).decode() for i in range(40)} | {40: "x" * 17_000_000}
    pages = spark.createDataFrame(list(texts.items()), "page_id long, html string").withColumn("url", F.lit("u")).coalesce(1)
    warc.write_archives(pages, f"{scratch}/members", file_bytes=20_000)
    files = sorted(Path(scratch, "members").glob("part-*"))
    assert len(files) > 3 and all(f.name.endswith(".warc.gz") and f.stat().st_size < 45_000 for f in files)
    assert b"".join(gzip.decompress(f.read_bytes()) for f in files).count(b"WARC/1.1\r\n") == len(texts)
    for row in warc.read_archives(spark, f"{scratch}/members").collect():
        member = zlib.decompressobj(wbits=31)
        record = member.decompress(Path(scratch, "members", row.archive).read_bytes()[row.offset :])
        assert member.eof and record.startswith(b"WARC/1.1\r\n") and record.endswith(f"\r\n\r\n{texts[row.page_id]}\r\n\r\n".encode())


def test_no_pages_give_no_records(spark, scratch):
    warc.write_archives(spark.createDataFrame([], "page_id long, url string, html string"), f"{scratch}/none")
    assert warc.read_archives(spark, f"{scratch}/none").count() == 0


def test_url_verdicts(spark):
    urls = {
        1: "https://WWW.Shop.Example.NET/en/1?x", 2: "http://example.net/de/1", 3: "http://example.net", 4: "http://example.com/de/#a",
        5: "http://badexample.com/de/", 6: "http://x.org/fr/", 7: None, 8: "no scheme", 9: "https://m.ads-track.example.org/en/7", 10: "https://blog.flowers.example.org/en/7?u=http://a.net/",
    }
    pages = spark.createDataFrame(list(urls.items()), "page_id long, url string")
    rows = {r.page_id: r for r in url_filter.judge_urls(pages).collect()}
    assert (rows[1].host, rows[1].path, rows[1].rule, rows[1].verdict) == ("www.shop.example.net", "/en/1", "example.net/en/", "allow")
    assert [rows[i].rule for i in range(2, 9)] == ["net/", None, "example.com/de/", None, "org/fr/", None, None]
    assert [(rows[i].host, rows[i].path) for i in (7, 8)] == [("", "")] * 2
    assert [rows[i].verdict for i in (2, 4, 6, 9, 10)] == ["block", "block", "allow", "block", "allow"]
    assert url_filter.judge_urls(pages, url_filter.labelled_urls(spark).limit(0)).filter("block_score > 0").count() == 0


def test_grams_of_a_host(spark):
    grams = spark.range(1).select(F.concat(*url_filter._grams(F.lit("abc"), "h")).alias("g"), F.concat(*url_filter._grams(F.lit(""), "p")).alias("none")).first()
    assert sorted(grams.g) == ["h^ab", "h^abc", "habc", "habc$", "hbc$"] and grams.none == []


def test_sites_that_were_not_learned_are_judged_by_their_names(spark):
    # Made-up sites; none is in the labelled table.
    bad = "pokerking lucky-casino cheaploans quick-loans-4u buy-viagra bestbetting777 sexcams free-porn-tube mega-jackpot pills-express adserver7 spam-links bingo-palace slots-heaven payday-cash"
    good = "springfield-school rosegarden dailyweather thornhill northern-lights mapleleaf essexchurch adelaide-theatre bettertogether pillowcase railtracks greenvalley mathsforkids oldbooks tionther ththing ronther-blog castlehill"
    rows = [(f"https://{host}.example.{zone}/en/{i}", kind) for kind, names in (("block", bad), ("allow", good)) for i, host in enumerate(names.split()) for zone in ("com", "org")]
    known = {r.host for r in url_filter.labelled_urls(spark).select(url_filter.url_parts(F.col("url"))[0].alias("host")).collect()}
    assert not [url for url, _ in rows if url.split("/")[2] in known]
    judged = url_filter.judge_urls(spark.createDataFrame(rows, "url string, kind string")).collect()
    wrong = [(r.host, round(r.block_score, 2)) for r in judged if r.verdict != r.kind]
    assert len(wrong) <= len(judged) / 10, wrong


def test_nearest_neighbours_against_brute_force(spark):
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(1500, 12)).astype(np.float32) * rng.uniform(0.5, 2, (1500, 1)).astype(np.float32)
    vectors[100:400] = vectors[100]  # one very common vector
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(5000, None), (5010, [0.0] * 12), (5020, [float("nan")] * 12), (5030, [None] * 12), (5040, [])]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>")
    found = nearest.nearest_neighbours(table, table.filter("vec_id % 10 = 0"), k=20).toPandas()
    assert found.query_id.max() < 1500 and found.groupby("query_id").size().eq(20).all() and found.query_id.nunique() == 150
    wide, hits = vectors.astype(float), 0
    for query, group in found.groupby("query_id"):
        scores = wide @ wide[query]
        best = [i for i in np.lexsort((np.arange(1500), -scores)) if i != query][:20]
        hits += len(set(best) & set(group.vec_id))
        np.testing.assert_allclose(group.score, scores[group.vec_id], rtol=1e-12)
        assert list(group.sort_values("rank").vec_id) == [i for i in sorted(group.vec_id, key=lambda i: (-scores[i], i))]
    assert hits / len(found) >= 0.9
    few = table.filter("vec_id < 5")
    assert nearest.nearest_neighbours(few, few.filter("vec_id = 0")).count() == 4
    assert nearest.nearest_neighbours(table.limit(0), table.limit(0)).count() == 0


def test_many_shards_and_blocks_of_queries_against_brute_force(spark):
    vectors = np.random.default_rng(5).normal(size=(1200, 8))
    table = nearest.usable_vectors(spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>"), "vec_id", "embedding")
    index = nearest.build_index(table, 10, shard_vectors=200)
    assert index.count() >= 5
    found = nearest.search_index(index, table.filter("id % 4 = 0"), 10, block=60).toPandas()
    assert found.query_id.nunique() == 300 and found.groupby("query_id").size().eq(10).all()
    hits = 0
    for query, group in found.groupby("query_id"):
        scores = vectors @ vectors[query]
        hits += len(set(group.id) & {int(i) for i in [i for i in np.argsort(-scores) if i != query][:10]})
    assert hits / len(found) >= 0.9


def test_small_tables_of_separate_clusters_are_searched_whole(spark):
    rng = np.random.default_rng(1)
    vectors = np.repeat(np.eye(4), 25, axis=0) + rng.normal(scale=0.01, size=(100, 4))
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    found = nearest.nearest_neighbours(table, table, k=20).toPandas()
    for query, group in found.groupby("query_id"):
        scores = vectors @ vectors[query]
        assert list(group.sort_values("rank").vec_id) == [i for i in np.argsort(-scores) if i != query][:20]
    assert found.query_id.nunique() == 100
