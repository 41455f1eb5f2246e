"""Readers for the landed tables of a log warehouse directory.

A warehouse directory holds one Parquet dataset per table:

* ``access_log``  -- one row per landed log line (file_name, line_no, received_at, line)
* ``log_files``   -- the catalogue of log files and where to fetch them
* ``job_runs``    -- raw arguments of submitted report runs

Only the columns a query uses are read: Spark prunes the others at the scan.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

ACCESS_LOG = "access_log"
LOG_FILES = "log_files"
JOB_RUNS = "job_runs"


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def spread_over_cores(df: DataFrame) -> DataFrame:
    """Spread rows evenly if their scan has fewer tasks than there are cores.

    For inputs known to be small: nothing in the library calls this unless asked to.

    Parsing lines is the CPU-heavy part of every report.  A large table is
    read in many splits and is left alone (a shuffle of all its raw lines
    would cost more than it saves); a single big Parquet row group or gzip
    file is one split, and spreading its rows first lets every core parse.
    Rows are hashed by their position in the scan, which spreads repeated
    lines too and, unlike a round-robin repartition, needs no sort first; the
    position is the same when a lost task is recomputed.

    The spread rows are counted with an observed metric.  Besides reporting
    how many rows were spread, the observation is a point Catalyst does not
    move filters across, so the line-pattern filter of the parse runs after
    the shuffle on every core instead of before it in the single scan task.
    """
    try:
        cores = df.sparkSession.sparkContext.defaultParallelism
        splits = df.rdd.getNumPartitions()
    except Exception:  # sessions without RDD access (Spark Connect) plan without the hint
        return df
    if splits < cores:
        spread = df.repartition(cores, F.monotonically_increasing_id())
        return spread.observe(f"spread-rows-{uuid.uuid4().hex}", F.count(F.lit(1)).alias("rows"))
    return df


def access_log(spark: SparkSession, tables_dir: str, columns: tuple[str, ...] = ("line",), spread: bool = False) -> DataFrame:
    """The access_log table, reduced to ``columns``; ``spread`` deals a small table's rows over the cores."""
    lines = read_table(spark, tables_dir, ACCESS_LOG).select(*columns)
    return spread_over_cores(lines) if spread else lines


def log_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, LOG_FILES)


def job_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, JOB_RUNS)
