"""Every warehouse report against its SQL statement, row for row."""

from __future__ import annotations

import pytest

from log_tables import duckdb_rows, same_rows, spark_rows, tables_dir
from logtally.plans import warehouse, warehouse_sql

CASES = [
    (warehouse.parse_access_log, warehouse_sql.PARSED_LINES),
    (warehouse.rejected_lines, warehouse_sql.REJECTED_LINES),
    (warehouse.clean_access_records, warehouse_sql.CLEAN_RECORDS),
    (warehouse.undated_records, warehouse_sql.UNDATED_RECORDS),
    (warehouse.parse_totals, warehouse_sql.PARSE_TOTALS),
    (warehouse.parse_quality_by_file, warehouse_sql.PARSE_QUALITY_BY_FILE),
    (warehouse.daily_pair_counts, warehouse_sql.DAILY_PAIR_COUNTS),
    (warehouse.daily_host_counts, warehouse_sql.DAILY_HOST_COUNTS),
    (warehouse.daily_url_counts, warehouse_sql.DAILY_URL_COUNTS),
    (warehouse.daily_request_totals, warehouse_sql.DAILY_REQUEST_TOTALS),
    (warehouse.daily_status_totals, warehouse_sql.DAILY_STATUS_TOTALS),
    (warehouse.hourly_request_totals, warehouse_sql.HOURLY_REQUEST_TOTALS),
    (warehouse.top_pairs_per_utc_day, warehouse_sql.TOP_PAIRS_PER_UTC_DAY),
    (warehouse.top_pairs_per_day, warehouse_sql.TOP_PAIRS_PER_DAY),
    (warehouse.top_pairs_ranked, warehouse_sql.TOP_PAIRS_RANKED),
    (warehouse.top_pairs_unnested, warehouse_sql.TOP_PAIRS_PER_DAY),
    (warehouse.top_hosts_per_day, warehouse_sql.TOP_HOSTS_PER_DAY),
    (warehouse.top_urls_per_day, warehouse_sql.TOP_URLS_PER_DAY),
    (warehouse.report_row_count, warehouse_sql.REPORT_ROW_COUNT),
    (warehouse.run_requested_reports, warehouse_sql.RUN_REQUESTED_REPORTS),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_report_matches_sql(spark, folder, query, sql):
    d = tables_dir(folder)
    got = spark_rows(query(spark, d))
    want = duckdb_rows(sql, d)
    assert len(got) == len(want)
    assert same_rows(got, want)


def test_flagship_at_larger_scale(spark):
    d = tables_dir("sf0.01")
    got = spark_rows(warehouse.top_pairs_per_day(spark, d))
    assert same_rows(got, duckdb_rows(warehouse_sql.TOP_PAIRS_PER_DAY, d))


def test_nested_lists_are_in_rank_order(spark):
    d = tables_dir("sf0.001")
    nested = warehouse.top_pairs_nested(spark, d).collect()
    ranked = spark_rows(warehouse.top_pairs_ranked(spark, d))
    by_day: dict = {}
    for day, rank, host, url, count in sorted(ranked, key=lambda r: (str(r[0]), r[1])):
        by_day.setdefault(day, []).append((host, url, day, count))
    assert {r.accessDate: [tuple(e) for e in r.top] for r in nested} == by_day
    assert all(1 <= len(r.top) <= 5 for r in nested)


def test_laws_hold(spark):
    d = tables_dir("odd")
    totals = warehouse.parse_totals(spark, d).first()
    assert totals.lines == totals.accepted + totals.rejected
    assert totals.undated <= totals.accepted
    pair_sum = warehouse.daily_pair_counts(spark, d).groupBy().sum("count").first()[0]
    assert pair_sum == totals.accepted
    day_totals = spark_rows(warehouse.daily_request_totals(spark, d))
    assert sum(r[1] for r in day_totals) == totals.accepted
    assert all(r[4] >= max(r[2], r[3]) for r in day_totals)
    assert sum(r[4] for r in day_totals) == warehouse.daily_pair_counts(spark, d).count()
    five = set(spark_rows(warehouse.top_pairs_per_day(spark, d, 5)))
    six = set(spark_rows(warehouse.top_pairs_per_day(spark, d, 6)))
    assert five <= six


@pytest.mark.parametrize("bad", [0, -1, 2.5, "5", True])
def test_bad_top_n_fails_before_reading(spark, bad):
    with pytest.raises(ValueError):
        warehouse.top_pairs_per_day(spark, "/nonexistent-folder", bad)


def test_console_report_prints_every_row_in_report_order(spark):
    import io

    out = io.StringIO()
    rows = spark_rows(warehouse.console_report(spark, tables_dir("odd"), out=out))
    printed = out.getvalue().split("\n")[1:-1]
    assert len(printed) == len(rows)
    parsed = [p.split("\t") for p in printed]
    days = [p[2] for p in parsed]
    dated = [d for d in days if d != "NULL"]
    assert dated == sorted(dated) and days[len(dated):] == ["NULL"] * (len(days) - len(dated))
    for a, b in zip(parsed, parsed[1:]):
        if a[2] == b[2]:
            assert (-int(a[3]), a[0], a[1]) <= (-int(b[3]), b[0], b[1])


def test_land_clean_records_rerun_replaces(spark, scratch):
    import os

    path = os.path.join(scratch, "clean")
    first = sorted(spark_rows(warehouse.land_clean_records(spark, tables_dir("sf0.001"), path)), key=str)
    second = sorted(spark_rows(warehouse.land_clean_records(spark, tables_dir("sf0.001"), path)), key=str)
    assert first == second
    assert len(second) == warehouse.clean_access_records(spark, tables_dir("sf0.001")).count()
