"""Serving submitted report runs.

``job_runs`` holds the raw arguments of every submitted run.  Each run is
checked (see ``logtally.functions.arguments``); invalid runs are reported
with their reason and give no rows, without failing the others.  Valid runs
get the daily top-N report of the ranking and N they ask for.

All runs are served by one plan: each ranking's daily counts are computed
once and ranked once up to the largest N any run asks of it, and every run
takes the rows that its N reaches.  Runs with equal N and ranking get equal rows.
"""

from __future__ import annotations

import sys
from contextlib import ExitStack, closing
from typing import TextIO

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logtally.functions.arguments import run_decisions
from logtally.operators import counts, ranking, records
from logtally.plans.jobs import KEYS_BY_RANKING
from logtally.sinks import console
from logtally.sinks.csv_report import WRITE_OPTIONS

RUN_REPORT_COLUMNS = ("run_id", "ranking", "hostname", "url", "accessDate", "count")
# So many valid runs are sent whole to every task, where they meet the ranked rows.
BROADCAST_RUNS = 50_000
# With more of them, rows of popular reports are dealt out to so many parts before the runs are joined.
SALTS = 32


def counts_by_ranking(pair_counts: DataFrame, ranking_name: str) -> DataFrame:
    """Daily counts of a ranking's keys, derived from the (host, URL, day) counts.

    Host and URL counts are sums over the much smaller pair counts, so all
    three rankings share one scan, one parse and one pair-count shuffle
    (Spark reuses the identical exchange within the plan).
    """
    keys = KEYS_BY_RANKING[ranking_name]
    if tuple(keys) == tuple(counts.PAIR_KEYS):
        return pair_counts
    return pair_counts.groupBy(*keys, "accessDate").agg(F.sum("count").cast("bigint").alias("count"))


def ranked_rows(daily: DataFrame, ranking_name: str, largest: int) -> DataFrame:
    """Report rows of one ranking up to the largest N: (ranking, hostname, url, accessDate, count, rank)."""
    keys = KEYS_BY_RANKING[ranking_name]
    host = F.col("hostname") if "hostname" in keys else F.lit(None).cast("string")
    url = F.col("url") if "url" in keys else F.lit(None).cast("string")
    ranked = ranking.rank_within_day(daily, largest, keys)
    return ranked.select(F.lit(ranking_name).alias("ranking"), host.alias("hostname"), url.alias("url"), "accessDate", "count", "rank")


def rows_of_runs(ranked: DataFrame, valid: DataFrame, few: bool) -> DataFrame:
    """The ranked rows that each run's N reaches; ``few`` runs are broadcast, and no ranked row is moved."""
    reached = F.col("rank") <= F.col("top_n")
    if few:
        return ranked.join(F.broadcast(valid), "ranking").where(reached)
    salted = valid.withColumn("part", F.pmod(F.xxhash64("run_id"), F.lit(SALTS)))
    dealt = ranked.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
    return dealt.join(salted, ["ranking", "part"]).where(reached)


def requested_reports(runs: DataFrame, lines: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(report rows of every valid run, decisions of every run, the ranked rows that the runs share).

    ``runs`` has run_id, env_arg, n_arg, ranking; ``lines`` has ``line``.
    Each ranking is ranked once, up to the largest N asked of it, and kept; runs
    are joined to its rows afterwards.
    """
    decisions = run_decisions(runs).checkpoint()
    valid = decisions.where("valid").select("run_id", "top_n", F.col("ranking_used").alias("ranking"), "sink")
    asked = valid.groupBy("ranking").agg(F.max("top_n").alias("largest"), F.count(F.lit(1)).alias("runs")).collect()
    wanted = {r.ranking: r.largest for r in asked}
    pair_counts = counts.daily_counts(records.clean_records(lines), counts.PAIR_KEYS)
    if len(wanted) > 1:
        # Several rankings read the same pair counts: keep them once in the
        # shared folder rather than scan, parse and count the lines again.
        pair_counts = pair_counts.checkpoint()
    parts = [ranked_rows(counts_by_ranking(pair_counts, name), name, int(largest)) for name, largest in sorted(wanted.items())]
    ranked = runs.sparkSession.createDataFrame([], "ranking string, hostname string, url string, accessDate date, count bigint, rank int")
    for part in parts:
        ranked = ranked.unionByName(part)
    ranked = ranked.checkpoint()
    rows = rows_of_runs(ranked, valid, sum(r.runs for r in asked) <= BROADCAST_RUNS)
    return rows.select(*RUN_REPORT_COLUMNS, "rank", "sink"), decisions, ranked


def print_runs(ranked: DataFrame, decisions: DataFrame, out: TextIO | None = None) -> None:
    """Print every row of every console run: by run, then day (NULL day last), then rank.

    Many runs ask for the same rows.  Each ranking's rows are fetched once, up to
    the largest N that a console run asks of it, and printed for every run from there.
    """
    out = out if out is not None else sys.stdout
    printed = decisions.where(F.col("valid") & (F.col("sink") == "console")).select("run_id", "top_n", "ranking_used")
    largest = printed.groupBy("ranking_used").agg(F.max("top_n").alias("n")).collect()
    out.write("\t".join(RUN_REPORT_COLUMNS) + "\n")
    with ExitStack() as opened:
        lines = {}
        for name, n in largest:
            rows = ranked.where((F.col("ranking") == name) & (F.col("rank") <= n)).orderBy(F.col("accessDate").asc_nulls_last(), "rank")
            lines[name] = opened.enter_context(closing(console.RankedLines(rows.select(*RUN_REPORT_COLUMNS[1:]), "accessDate")))
        for run_id, n, name in printed.orderBy("run_id").toLocalIterator():
            out.writelines(f"{run_id}\t{line}" for line in lines[name].top(n))
    out.flush()


def serve_runs(
    spark: SparkSession,
    runs: DataFrame,
    lines: DataFrame,
    work_dir: str,
    out: TextIO | None = None,
) -> DataFrame:
    """Serve every run and return its report rows.

    Invalid runs and their reasons are written to ``work_dir/invalid_runs``.
    Runs whose environment is exactly 'local' are printed (every row, values
    whole); every other valid run gets a headerless CSV report in
    ``work_dir/reports/run_id=<id>/``, sorted by day, then rank.  The sort is
    a distributed range sort, so a run asking for every row of a large table
    is written by many tasks (part files in order) rather than by one.
    """
    rows, decisions, ranked = requested_reports(runs, lines)
    decisions.where(~F.col("valid")).select("run_id", "reason").write.mode("overwrite").parquet(
        f"{work_dir}/invalid_runs"
    )
    print_runs(ranked, decisions, out)
    (
        rows.where(F.col("sink") == "csv")
        .orderBy("run_id", F.col("accessDate").asc_nulls_last(), "rank")
        .select("run_id", "hostname", "url", "accessDate", "count")
        .write.mode("overwrite")
        .options(**WRITE_OPTIONS)
        .partitionBy("run_id")
        .csv(f"{work_dir}/reports")
    )
    return rows.select(*RUN_REPORT_COLUMNS)
