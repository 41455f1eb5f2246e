"""Run-argument checks: the Spark expressions against the plain Python rule."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from log_tables import tables_dir
from logtally import tables
from logtally.functions import arguments as A

# Made-up argument texts covering signs, zeros, other scripts' digits and junk.
N_TEXTS = ["5", "+5", "-5", "-0", "0", "007", "5.0", "1e3", "five", " 5", "5 ", "", None, "５", "+０７",
           "٣", "\U0001d7d3", "2147483647", "2147483648", "99999999999999999999", "0" * 30 + "7", "+", "5\n"]


def test_expression_matches_python_rule(spark):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(N_TEXTS)], "i int, n string")
    got = {r.i: r.v for r in df.select("i", A.top_n_value(F.col("n")).alias("v")).collect()}
    for i, text in enumerate(N_TEXTS):
        assert got[i] == A.parse_top_n(text), repr(text)
    assert A.parse_top_n("５") == 5 and A.parse_top_n("0" * 30 + "7") == 7


def test_job_runs_decisions(spark):
    runs = tables.job_runs(spark, tables_dir("sf0.01"))
    rows = A.run_decisions(runs).join(runs, "run_id").collect()
    assert len(rows) == 240
    for r in rows:
        n = A.parse_top_n(r.n_arg)
        valid = r.env_arg is not None and n is not None and (r.ranking is None or r.ranking in A.RANKINGS)
        assert r.valid == valid
        assert r.top_n == (n if valid else None)
        assert r.ranking_used == ((r.ranking or "pairs") if valid else None)
        assert r.sink == (("console" if r.env_arg == "local" else "csv") if valid else None)
        assert (r.reason is None) == valid


def test_check_arguments():
    assert A.check_arguments("local", "5") == ("console", 5, "pairs")
    assert A.check_arguments("Local", "+07", "urls") == ("csv", 7, "urls")
    for env, n in [(None, "5"), ("prod", "0"), ("prod", "five"), ("prod", None)]:
        with pytest.raises(ValueError):
            A.check_arguments(env, n)
