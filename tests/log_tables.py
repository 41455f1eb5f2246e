"""What several tests need: the table folders, rows from Spark and DuckDB, and comparing them."""

from __future__ import annotations

import os

import duckdb


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def tables_dir(name: str) -> str:
    return os.path.join(data_root(), name)


def duckdb_rows(sql: str, folder: str) -> list[tuple]:
    """Run SQL in DuckDB with the folder's tables registered as views."""
    con = duckdb.connect()
    for name in ("access_log", "log_files", "job_runs"):
        path = os.path.join(folder, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return [tuple(r) for r in con.execute(sql).fetchall()]


def spark_rows(df) -> list[tuple]:
    return [tuple(r) for r in df.collect()]


def sort_key(row: tuple):
    return tuple((v is None, v if v is not None else 0) if not isinstance(v, (list, tuple)) else (False, repr(v)) for v in row)


def same_rows(left: list[tuple], right: list[tuple]) -> bool:
    return sorted(left, key=sort_key) == sorted(right, key=sort_key)
