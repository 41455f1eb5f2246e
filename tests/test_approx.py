"""Approximate top-N against exact counts, with summaries small enough to prune."""

from __future__ import annotations

import collections
import datetime as dt

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from log_tables import tables_dir
from logtally.operators import approx, counts, records
from logtally import tables


def check_bounds(clean, keys, n, counters):
    exact = collections.defaultdict(collections.Counter)
    for r in clean.select(*keys, "accessDate").collect():
        exact[r[-1]][tuple(r[:-1])] += 1
    got = collections.defaultdict(dict)
    for r in approx.approx_top_n_per_day(clean, n, keys, counters).collect():
        got[r.accessDate][tuple(r[: len(keys)])] = r.est_count
    assert set(got) <= set(exact)
    for day, c in exact.items():
        total = sum(c.values())
        err = approx.error_bound(total, counters)
        ranked = sorted(c.values(), reverse=True)
        c5 = ranked[n - 1] if len(ranked) >= n else 0
        returned = got[day]
        assert len(returned) <= n
        for key, est in returned.items():
            assert abs(est - c[key]) <= err
            assert c[key] >= c5 - 2 * err
        for key, true in c.items():
            if true > c5 + 2 * err:
                assert key in returned


@pytest.mark.parametrize("keys", [counts.PAIR_KEYS, counts.HOST_KEYS, counts.URL_KEYS])
@pytest.mark.parametrize("counters", [20, approx.TRACKED])
def test_bounds_hold(spark, keys, counters):
    lines = tables.access_log(spark, tables_dir("sf0.01")).select("line").repartition(5)
    check_bounds(records.clean_records(lines), keys, 5, counters)


def test_bounds_hold_on_odd_rows(spark):
    lines = tables.access_log(spark, tables_dir("odd")).select("line")
    check_bounds(records.clean_records(lines), counts.PAIR_KEYS, 5, 10)


def test_fewer_counters_than_n_is_refused(spark):
    lines = tables.access_log(spark, tables_dir("sf0.001")).select("line")
    with pytest.raises(ValueError):
        approx.approx_top_n_per_day(records.clean_records(lines), 5, counts.PAIR_KEYS, tracked=4)


DAYS = [dt.date(2025, 7, 1), dt.date(2025, 7, 2), None]


@settings(max_examples=5, deadline=None)
@given(
    st.lists(
        st.tuples(st.integers(0, 40), st.sampled_from(DAYS), st.integers(1, 30)),
        min_size=1,
        max_size=60,
    ),
    st.integers(5, 12),
    st.integers(1, 6),
)
def test_bounds_hold_on_generated_skew(spark, groups, counters, parts):
    # Made-up records: (host number, day, repeats); a few keys get most rows.
    rows = [(f"h{h % 7 if h < 30 else h}", "/u", day) for h, day, k in groups for _ in range(k)]
    df = spark.createDataFrame(rows, "hostname string, url string, accessDate date").repartition(parts)
    check_bounds(df, counts.HOST_KEYS, 5, counters)
