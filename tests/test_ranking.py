"""Daily top-N on a small made-up set of dated records."""

from __future__ import annotations

import datetime as dt

import pytest

from logtally.operators import approx, counts, ranking

D5, D6 = dt.date(2024, 3, 5), dt.date(2024, 3, 6)
# Made-up dated records: (host, URL, day, times repeated).
DATED = [("a", "/x", D5, 3), ("b", "/y", D5, 2), ("b", "/z", D5, 2), ("c", "/y", D5, 2), ("a", "/x", D6, 1), ("d", "/x", None, 2)]


@pytest.fixture()
def dated(spark):
    rows = [(h, u, d) for h, u, d, k in DATED for _ in range(k)]
    return spark.createDataFrame(rows, "hostname string, url string, accessDate date").repartition(3)


def top(df, n, keys):
    return sorted(ranking.top_n_per_day(counts.daily_counts(df, keys), n, keys).collect(), key=str)


def test_pairs(dated):
    assert top(dated, 1, counts.PAIR_KEYS) == sorted([("a", "/x", D5, 3), ("a", "/x", D6, 1), ("d", "/x", None, 2)], key=str)
    assert top(dated, 2, counts.PAIR_KEYS) == sorted(
        [("a", "/x", D5, 3), ("b", "/y", D5, 2), ("a", "/x", D6, 1), ("d", "/x", None, 2)], key=str
    )
    assert len(top(dated, 10, counts.PAIR_KEYS)) == 6


def test_hosts_and_urls(dated):
    assert top(dated, 1, counts.HOST_KEYS) == sorted([("b", D5, 4), ("a", D6, 1), ("d", None, 2)], key=str)
    assert top(dated, 1, counts.URL_KEYS) == sorted([("/y", D5, 4), ("/x", D6, 1), ("/x", None, 2)], key=str)


def test_ranked_nested_unnested(dated):
    c = counts.daily_counts(dated, counts.PAIR_KEYS)
    ranked = ranking.rank_within_day(c, 3)
    nested = {r.accessDate: [tuple(e) for e in r.top] for r in ranking.nest_by_day(ranked).collect()}
    assert nested[D5] == [("a", "/x", D5, 3), ("b", "/y", D5, 2), ("b", "/z", D5, 2)]
    flat = sorted(ranking.unnest_days(ranking.nest_by_day(ranked)).collect(), key=str)
    assert flat == top(dated, 3, counts.PAIR_KEYS)


def test_exact_counts_are_within_approx_bounds(dated):
    got = sorted(approx.approx_top_n_per_day(dated, 2, counts.PAIR_KEYS).collect(), key=str)
    assert got == top(dated, 2, counts.PAIR_KEYS)


@pytest.mark.parametrize("bad", [0, -3, 1.5, None])
def test_bad_n(dated, bad):
    with pytest.raises(ValueError):
        ranking.top_n_per_day(counts.daily_counts(dated), bad)


@pytest.mark.parametrize("n", [1, 5, 40, 10_000])
def test_range_ranking_equals_window_ranking(spark, n):
    from log_tables import tables_dir
    from logtally import tables
    from logtally.operators import records

    lines = tables.access_log(spark, tables_dir("sf0.01"))
    c = counts.daily_counts(records.clean_records(lines), counts.PAIR_KEYS)
    by_window = ranking.rank_within_day(c, n, threshold=1 << 31).collect()
    by_range = ranking.rank_within_day(c, n, threshold=0).collect()
    assert sorted(map(tuple, by_window), key=str) == sorted(map(tuple, by_range), key=str)
