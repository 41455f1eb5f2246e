"""Command-line entry point for the daily top-N (host, URL) pairs job.

    spark-submit --py-files logtally.zip logtally/cli.py <environment> <N> \
        --catalogue PATH --work-dir DIR [--report PATH]
    python -m logtally.cli <environment> <N> --catalogue PATH --work-dir DIR   # local session

``environment`` exactly ``local`` prints every report row whole; any other
value writes one headerless CSV report.  ``N`` is taken as typed and checked
before anything is read (see ``logtally.functions.arguments``).  The catalogue
is a Parquet table of log files with file_id, file_name, charset,
primary_url and mirror_url; every file is loaded from its primary URL, or
from its mirror when the primary is unusable.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from logtally.functions.arguments import check_arguments
from logtally.plans.jobs import daily_top_pairs_job


def parse_args(argv: list[str]) -> argparse.Namespace:
    parser = argparse.ArgumentParser(prog="logtally", description="Daily top-N (host, URL) pairs of access logs.")
    parser.add_argument("environment", help="'local' prints the report; anything else writes CSV")
    parser.add_argument("n", help="rows to keep per day, a whole number of at least 1")
    parser.add_argument("--catalogue", required=True, help="Parquet table of the log files to load")
    parser.add_argument("--work-dir", required=True, help="shared folder for the job's working tables")
    parser.add_argument("--report", default=None, help="CSV report folder (default: WORK_DIR/report)")
    return parser.parse_args(argv)


def main(argv: list[str] | None = None) -> int:
    args = parse_args(sys.argv[1:] if argv is None else argv)
    try:
        check_arguments(args.environment, args.n)
    except ValueError as exc:
        print(f"logtally: {exc}", file=sys.stderr)
        return 2
    spark = SparkSession.builder.appName("logtally-daily-top-pairs").getOrCreate()
    catalogue = spark.read.parquet(args.catalogue)
    rows = daily_top_pairs_job(spark, args.environment, args.n, catalogue, args.work_dir, args.report)
    if args.environment != "local":
        print(f"logtally: wrote {rows.count()} report rows to {args.report or args.work_dir + '/report'}")
    return 0


if __name__ == "__main__":
    sys.exit(main())
