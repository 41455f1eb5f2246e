"""Traffic reports against SQL, and their rules on small logs made up for the tests."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter

import pytest

from log_tables import duckdb_rows, same_rows, spark_rows, tables_dir
from logtally.operators import paths, requests, sections, summaries, trends, visits
from logtally.plans import traffic, traffic_sql, warehouse

CASES = [
    (traffic.build_request_table, traffic_sql.REQUEST_TABLE),
    (traffic.host_visits, traffic_sql.HOST_VISITS),
    (traffic.frequent_paths, traffic_sql.FREQUENT_PATHS),
    (traffic.host_peak_rates, traffic_sql.HOST_PEAK_RATES),
    (traffic.failing_urls, traffic_sql.FAILING_URLS),
    (traffic.rising_urls_per_day, traffic_sql.RISING_URLS_PER_DAY),
    (traffic.host_return_cohorts, traffic_sql.HOST_RETURN_COHORTS),
    (traffic.day_completeness, traffic_sql.DAY_COMPLETENESS),
    (traffic.daily_site_overview, traffic_sql.DAILY_SITE_OVERVIEW),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_report_matches_sql(spark, folder, query, sql):
    got, want = spark_rows(query(spark, tables_dir(folder))), duckdb_rows(sql, tables_dir(folder))
    assert len(got) == len(want) > 0
    assert same_rows(got, want)


def log(spark, *rows):
    """A log of (host, time, rest of the line), one file."""
    lines = [("f", i, f'{host} - - [{time}] "GET {url} HTTP/1.0" {rest}') for i, (host, time, url, rest) in enumerate(rows)]
    return spark.createDataFrame(lines, "file_name string, line_no bigint, line string")


def at(clock: str, zone: str = "+0000", day: str = "05") -> str:
    return f"{day}/Jul/2025:{clock} {zone}"


def test_fields_of_a_request(spark):
    rows = log(
        spark, ("h", at("23:59:59", "-0400"), "/a", "404 12"), ("h", at("10:00:00"), "/a", "200 -"), ("h", at("10:00:00", "EST"), "/a", "200 99999999999999999999"),
        ("h", at("10:00:00"), "/a", "20 12"), ("h", at("10:00:00"), "/a", "200"), ("h", at("25:00:00"), "/a", " 200 1"), ("h", at("10:00:00"), "/a", "200 +5 x"),
    )
    got = [(r.method, r.requested_at and r.requested_at.isoformat(), r.status, r.bytes) for r in requests.typed_requests(rows).collect()]
    morning = "2025-07-05T10:00:00"
    assert got == [
        ("GET", "2025-07-06T03:59:59", 404, 12), ("GET", morning, 200, 0), ("GET", None, 200, None), ("GET", morning, None, None), ("GET", morning, 200, None),
        ("GET", None, None, None), ("GET", morning, 200, None),
    ]


def test_request_table_is_replaced_and_covers_every_position(spark, scratch):
    folder = tables_dir("odd")
    first = traffic.build_request_table(spark, folder, scratch).count()
    assert traffic.build_request_table(spark, folder, scratch).count() == first
    quarantined = spark.read.parquet(os.path.join(scratch, "quarantine"))
    positions = warehouse.tables.read_table(spark, folder, "access_log").select("file_name", "line_no").distinct().count()
    assert first + quarantined.count() == positions and quarantined.select("file_name", "line_no").distinct().count() == quarantined.count()


def test_thirty_idle_minutes_stay_one_visit_and_one_second_more_ends_it(spark):
    times = [("a", "23:50:00"), ("a", "23:50:00"), ("b", "10:00:00"), ("b", "10:30:00"), ("b", "11:00:01"), ("A", "23:55:00")]
    rows = log(spark, *[(host, at(clock), "/", "200 1") for host, clock in times], ("a", at("00:20:00", day="06"), "/", "200 1"), ("a", at("25:00:00"), "/", "200 1"))
    found = visits.host_visits(visits.active_slots(requests.typed_requests(rows))).collect()
    assert sorted((r.hostname, f"{r.started_at:%H:%M:%S}", f"{r.ended_at:%H:%M:%S}", r.requests) for r in found) == [
        ("A", "23:55:00", "23:55:00", 1), ("a", "23:50:00", "00:20:00", 3), ("b", "10:00:00", "10:30:00", 2), ("b", "11:00:01", "11:00:01", 1),
    ]


def test_paths_pass_over_images_keep_reloads_and_end_with_the_visit(spark):
    walk = ["/a", "/logo.GIF?x=1", "/b", "/b", "/b", "/c"]
    times = [f"10:{minute:02}:00" for minute in (0, 0, 0, 25, 50, 51)]
    rows = log(spark, *[(host, at(clock), url, "200 1") for host in ("x", "y") for clock, url in zip(times, walk)], ("x", at("12:00:00"), "/d", "200 1"), ("y", at("12:00:00"), "/d", "200 1"))
    found = paths.frequent_paths(paths.page_steps(requests.typed_requests(rows, keep=requests.POSITION)))
    pages = ["/a", "/b", "/b", "/b", "/c"]
    stretches = {" ".join(pages[i:j]) for i in range(5) for j in range(i + 2, 6)}
    assert sorted(map(tuple, found.collect())) == sorted((path, 2) for path in stretches)


@pytest.mark.parametrize("run_steps", [1, 2, 3])
def test_paths_cross_the_runs_that_steps_are_cut_into(spark, monkeypatch, run_steps):
    monkeypatch.setattr(paths, "RUN_STEPS", run_steps)
    pages = ["/a", "/b", "/b", "/c", "/d", "/a"]
    rows = log(spark, *[(host, at(f"10:00:{second:02}"), url, "200 1") for host in ("x", "y") for second, url in enumerate(pages)])
    found = paths.frequent_paths(paths.page_steps(requests.typed_requests(rows, keep=requests.POSITION)))
    stretches = {" ".join(pages[i:j]) for i in range(6) for j in range(i + 2, 7)}
    assert sorted(map(tuple, found.collect())) == sorted((path, 2) for path in stretches)


def test_paths_count_visits_not_requests_copies_or_lines_without_a_time(spark):
    reloads = [("x", at(f"10:00:{second:02}"), url, "200 1") for second, url in enumerate(["/a", "/b"] * 3)]
    rows = log(spark, *reloads, ("y", at("10:00:00"), "/b", "200 1"), ("y", at("25:00:00"), "/c", "200 1"), ("y", at("10:00:01"), "/c", "200 1"), ("z", at("10:00:00"), "/b", "200 1"), ("z", at("10:00:01"), "/c", "200 1"))
    lines = rows.union(rows).union(spark.createDataFrame([("f", 99, None), ("f", 100, "")], rows.schema))
    steps = paths.page_steps(requests.typed_requests(lines, keep=requests.POSITION))
    assert steps.count() == 10
    assert list(map(tuple, paths.frequent_paths(steps).collect())) == [("/b /c", 2)]


def test_requests_are_shuffled_once_to_become_steps(spark):
    rows = log(spark, *[("x", at("10:00:00"), url, "200 1") for url in ("/a", "/b")])
    steps = paths.page_steps(requests.typed_requests(rows, keep=requests.POSITION))
    steps.collect()
    plan = steps._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
    shuffles = [line for line in plan.splitlines() if "Exchange hashpartitioning" in line and "ReusedExchange" not in line]
    # Besides the requests only their minutes are shuffled: by host to find the visits, and back unless they are few.
    assert len(shuffles) <= 3 and sum("REPARTITION_BY_COL" in line for line in shuffles) == 1 and "ReusedExchange" in plan


def test_no_paths_without_requests(spark):
    assert paths.frequent_paths(paths.page_steps(requests.typed_requests(log(spark, ("x", at("25:00:00"), "/", "200 1")), keep=requests.POSITION))).isEmpty()


def test_a_busy_host_reaches_the_visits_as_slots(spark):
    start = dt.datetime(2025, 7, 5)
    steady = spark.range(200_000).selectExpr("'busy' AS hostname", f"timestamp'{start}' + make_interval(0, 0, 0, 0, 0, 0, id % 86400) AS requested_at")
    slots = visits.active_slots(steady)
    assert slots.count() == 48
    assert [r.requests for r in visits.host_visits(slots).collect()] == [200_000]


def test_bursts_across_the_borders_of_minutes_and_slices(spark):
    times = ["10:00:59", "10:01:58", "10:59:30", "11:00:00", "11:00:29", "11:00:30", "12:00:00", "12:01:00"]
    rows = requests.typed_requests(log(spark, *[("h", at(clock), "/", "200 1") for clock in times], ("g", at("10:00:00"), "/", "200 1"), ("g", at("10:01:00"), "/", "200 1")))
    found = {r.hostname: (r.requests, r.peak_requests, f"{r.peak_started_at:%H:%M:%S}") for r in visits.host_peaks(rows).collect()}
    assert found == {"h": (8, 3, "10:59:30"), "g": (2, 1, "10:00:00")}


def test_a_day_after_a_gap_has_no_rises(spark):
    rows = [("/a", 1, 5), ("/a", 2, 9), ("/b", 2, 4), ("/c", 2, 4), ("/a", 4, 50), ("/a", 5, 50), ("/b", 5, 1), ("/d", None, 9)]
    counts = spark.createDataFrame([(u, d and dt.date(2025, 7, d), n) for u, d, n in rows], "url string, accessDate date, count bigint")
    assert [tuple(r) for r in trends.rising_per_day(counts, 2).sort("accessDate", "url").collect()] == [
        ("/a", dt.date(2025, 7, 2), 9, 5, 4), ("/b", dt.date(2025, 7, 2), 4, 0, 4), ("/b", dt.date(2025, 7, 5), 1, 0, 1),
    ]
    with pytest.raises(ValueError):
        trends.rising_per_day(counts, 0)


def test_cohorts_add_up(spark):
    folder = tables_dir("sf0.01")
    cohorts = traffic.host_return_cohorts(spark, folder).collect()
    hosts = {r.accessDate: r.hosts for r in warehouse.daily_request_totals(spark, folder).collect() if r.accessDate}
    active = Counter()
    for r in cohorts:
        active[r.first_day + dt.timedelta(r.days_later)] += r.hosts
    assert active == hosts
    dated = warehouse.clean_access_records(spark, folder).where("accessDate IS NOT NULL")
    at_first = {r.first_day: r.hosts for r in cohorts if r.days_later == 0}
    assert sum(at_first.values()) == dated.select("hostname").distinct().count()
    assert all(r.hosts <= at_first[r.first_day] for r in cohorts)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_unique_hosts_are_close_for_every_range(spark, folder):
    exact = {(day, days): n for day, days, n in duckdb_rows(traffic_sql.UNIQUE_HOSTS_OVER_DAYS, tables_dir(folder))}
    found = {(r.accessDate, r.days): r.est_hosts for r in traffic.unique_hosts_over_days(spark, tables_dir(folder)).collect()}
    assert found.keys() == exact.keys()
    assert all(abs(found[k] - n) <= max(1, 0.05 * n) for k, n in exact.items())


def test_host_summaries_of_two_loads_merge(spark):
    records = warehouse.clean_access_records(spark, tables_dir("sf0.001"))
    halves = [records.where(f"hash(url) % 2 {op} 0") for op in ("=", "<>")]
    merged = summaries.merged_hosts(summaries.daily_hosts(halves[0]).union(summaries.daily_hosts(halves[1])))
    assert same_rows(spark_rows(summaries.unique_hosts(merged)), spark_rows(summaries.unique_hosts(summaries.daily_hosts(records))))


def share_is_right(sizes: list[int], value: int, p: float) -> bool:
    n = len(sizes)
    return value in sizes and sum(s < value for s in sizes) <= (p + 0.01) * n and sum(s <= value for s in sizes) >= (p - 0.01) * n


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_response_sizes(spark, folder):
    exact = {row[:2]: row[2:] for row in duckdb_rows(traffic_sql.URL_RESPONSE_SIZES, tables_dir(folder))}
    found = traffic.url_response_sizes(spark, tables_dir(folder)).collect()
    assert len(found) == len(exact)
    for r in found:
        *totals, sizes = exact[r.url, r.accessDate]
        assert [r.responses, r.total_bytes, r.max_bytes] == totals and r.p50_bytes <= r.p95_bytes <= r.max_bytes
        assert share_is_right(sizes, r.p50_bytes, 0.5) and share_is_right(sizes, r.p95_bytes, 0.95)


def test_sizes_of_many_days_combine(spark):
    sizes = spark.range(100_000).selectExpr("'/a' AS url", "date_add(date'2025-07-01', CAST(id % 9 AS int)) AS accessDate", "hash(id) % 50000 + 50000 AS bytes")
    sizes = sizes.selectExpr("url", "accessDate", "CAST(bytes AS bigint) AS bytes")
    month = summaries.typical_sizes(summaries.merged_sizes(summaries.daily_sizes(sizes), ["url"])).first()
    exact = [r.bytes for r in sizes.collect()]
    assert (month.responses, month.total_bytes, month.max_bytes) == (100_000, sum(exact), max(exact))
    assert share_is_right(exact, month.p50_bytes, 0.5) and share_is_right(exact, month.p95_bytes, 0.95)


def busy_by_hand(urls: list[str], percent: float = 1) -> set[tuple]:
    lies = [({page[: i + 1] for i, c in enumerate(page) if c == "/"} | {page}) for page in (u.split("?")[0] for u in urls)]
    taken, busy = [False] * len(urls), set()
    for section in sorted(set().union(*lies), key=len, reverse=True):
        own = [i for i, s in enumerate(lies) if section in s and not taken[i]]
        if 100 * len(own) >= percent * len(urls):
            busy.add((section, sum(section in s for s in lies), len(own)))
            for i in own:
                taken[i] = True
    return busy


def test_busiest_sections_equal_brute_force(spark):
    records = warehouse.clean_access_records(spark, tables_dir("odd"))
    found = {tuple(r) for r in traffic.busiest_sections(spark, tables_dir("odd")).collect()}
    assert found == busy_by_hand([r.url for r in records.collect()])
    small = ["/a/b/c", "/a/b/d", "/a/b/", "/a", "/a/", "x", "?q", "", "//", "/a/b/c?x=/y/"] * 2 + ["/z/1"]
    urls = spark.createDataFrame([(u,) for u in small], "url string")
    for percent in (5, 10, 20, 40):
        assert {tuple(r) for r in sections.busiest_sections(urls, percent).collect()} == busy_by_hand(small, percent)
    assert sections.busiest_sections(urls.limit(0)).count() == 0
