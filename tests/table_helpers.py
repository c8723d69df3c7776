"""Where the test tables lie, and comparing results with DuckDB."""

from __future__ import annotations

import math
import os

import duckdb

DATA_ROOT = os.environ["TEST_DATA_DIR"]
TABLES = ("users", "chat_groups", "dialogs", "group_log", "landing_lines")


def data_dir(name: str) -> str:
    return os.path.join(DATA_ROOT, name)


def duck_rows(sql: str, folder: str) -> list[tuple]:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return [tuple(r) for r in con.sql(sql).fetchall()]


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    return v


def normalized(rows) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=lambda r: tuple((x is None, str(type(x)), x if x is not None else 0) for x in r))


def assert_same_rows(spark_df, expected: list[tuple]):
    got = [tuple(r) for r in spark_df.collect()]
    assert len(got) == len(expected), f"{len(got)} rows, expected {len(expected)}"
    assert normalized(got) == normalized(expected)
