"""Checks of report-run arguments as typed by a user.

A run names an environment, N (how many rows to keep per day) and a ranking.
N is valid when it is an optional '+' or '-' followed by one or more Unicode
decimal digits (full-width and other scripts' digits count) and nothing else,
and its value lies in 1..2147483647 ('007' is 7).  The ranking is valid when
absent (meaning 'pairs') or exactly 'pairs', 'hosts' or 'urls'.  The
environment exactly 'local' prints to the console; any other value writes a
CSV report.

The same rule is available as a Python function for a single pair of
arguments and as Spark column expressions for a table of submitted runs.
"""

from __future__ import annotations

import sys
import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

MAX_TOP_N = 2**31 - 1
RANKINGS = ("pairs", "hosts", "urls")
DEFAULT_RANKING = "pairs"
CONSOLE_ENV = "local"


def _non_ascii_digits() -> tuple[str, str]:
    """Every non-ASCII Unicode decimal digit and its ASCII value, by rule."""
    chars, values = [], []
    for cp in range(128, sys.maxunicode + 1):
        ch = chr(cp)
        value = unicodedata.decimal(ch, None)
        if value is not None:
            chars.append(ch)
            values.append(str(value))
    return "".join(chars), "".join(values)


UNICODE_DIGITS, ASCII_VALUES = _non_ascii_digits()


# -- one pair of arguments ------------------------------------------------------


def parse_top_n(text: str | None) -> int | None:
    """The value of N, or None when ``text`` is not a valid N."""
    if text is None or text == "":
        return None
    sign, digits = (text[0], text[1:]) if text[0] in "+-" else ("", text)
    if not digits or any(unicodedata.decimal(ch, None) is None for ch in digits):
        return None
    value = int("".join(str(unicodedata.decimal(ch)) for ch in digits))
    if sign == "-":
        value = -value
    return value if 1 <= value <= MAX_TOP_N else None


def check_arguments(env_arg: str | None, n_arg: str | None, ranking: str | None = None) -> tuple[str, int, str]:
    """Validate a run's arguments before any data is read.

    Returns (sink, N, ranking) with sink 'console' or 'csv'; raises
    ``ValueError`` naming every invalid argument.
    """
    problems = []
    if env_arg is None:
        problems.append("the environment argument is missing")
    n = parse_top_n(n_arg)
    if n is None:
        problems.append(f"N must be a whole number from 1 to {MAX_TOP_N}, got {n_arg!r}")
    if ranking is not None and ranking not in RANKINGS:
        problems.append(f"ranking must be one of {', '.join(RANKINGS)}, got {ranking!r}")
    if problems:
        raise ValueError("; ".join(problems))
    sink = "console" if env_arg == CONSOLE_ENV else "csv"
    return sink, n, ranking or DEFAULT_RANKING


# -- a table of runs -----------------------------------------------------------------


def top_n_value(n_arg: Column) -> Column:
    """N as INT, or NULL when the text is not a valid N."""
    ascii_text = F.translate(n_arg, UNICODE_DIGITS, ASCII_VALUES)
    shaped = ascii_text.rlike(r"^[+-]?[0-9]+\z")
    negative = F.startswith(ascii_text, F.lit("-"))
    digits = F.regexp_replace(ascii_text, r"^[+-]?0*", "")
    in_range = (F.length(digits) >= 1) & (F.length(digits) <= 10)
    value = F.when(in_range, digits.try_cast("bigint"))
    ok = F.coalesce(shaped, F.lit(False)) & ~negative & in_range & (value <= MAX_TOP_N)
    return F.when(ok, value.cast("int"))


def ranking_is_valid(ranking: Column) -> Column:
    return ranking.isNull() | ranking.isin(*RANKINGS)


def sink_of(env_arg: Column) -> Column:
    return F.when(env_arg == F.lit(CONSOLE_ENV), F.lit("console")).otherwise(F.lit("csv"))


def run_decisions(runs, run_id: str = "run_id", env_col: str = "env_arg", n_col: str = "n_arg", ranking_col: str = "ranking"):
    """Per run: valid, top_n, ranking_used, sink and a reason when invalid."""
    env, n_arg, ranking = F.col(env_col), F.col(n_col), F.col(ranking_col)
    top_n = top_n_value(n_arg)
    env_ok = env.isNotNull()
    ranking_ok = ranking_is_valid(ranking)
    valid = env_ok & top_n.isNotNull() & ranking_ok
    reason = F.concat_ws(
        "; ",
        F.when(~env_ok, F.lit("the environment argument is missing")),
        F.when(
            top_n.isNull(),
            F.concat(
                F.lit(f"N must be a whole number from 1 to {MAX_TOP_N}, got "),
                F.coalesce(F.concat(F.lit("'"), n_arg, F.lit("'")), F.lit("nothing")),
            ),
        ),
        F.when(~ranking_ok, F.concat(F.lit("unknown ranking '"), ranking, F.lit("'"))),
    )
    return runs.select(
        F.col(run_id).alias("run_id"),
        valid.alias("valid"),
        F.when(valid, top_n).alias("top_n"),
        F.when(valid, F.coalesce(ranking, F.lit(DEFAULT_RANKING))).alias("ranking_used"),
        F.when(valid, sink_of(env)).alias("sink"),
        F.when(~valid, reason).alias("reason"),
    )
