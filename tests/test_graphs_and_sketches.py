"""Graph and sketch jobs against brute-force Python over the same rows."""

from __future__ import annotations

from collections import defaultdict

import duckdb
import numpy as np
import pytest

from table_helpers import data_dir
from vaultspark.plans import sketches


def _rows(sql: str, folder: str) -> list[tuple]:
    con = duckdb.connect()
    for t in ("dialogs", "group_log"):
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir(folder)}/{t}.parquet')")
    return con.sql(sql).fetchall()


def test_distinct_members_within_bounds(spark):
    exact = dict(_rows("SELECT group_id, count(DISTINCT user_id) FROM group_log WHERE group_id IS NOT NULL AND user_id IS NOT NULL GROUP BY 1", "odd"))
    got = {r.group_id: r.approx_members for r in sketches.approx_distinct_members(spark, data_dir("odd")).collect()}
    assert set(got) == set(exact)
    for g, e in exact.items():
        assert abs(got[g] - e) <= (2 if e <= 40 else 0.05 * e)


def test_length_percentiles_have_valid_ranks(spark):
    rows = _rows("SELECT message_group, length(message) FROM dialogs WHERE message_group IS NOT NULL AND message IS NOT NULL", "odd")
    per = defaultdict(list)
    for g, n in rows:
        per[g].append(n)
    got = {r.group_id: (r.p50, r.p90, r.p99) for r in sketches.approx_message_length_percentiles(spark, data_dir("odd")).collect()}
    assert set(got) == set(per)
    for g, values in per.items():
        values.sort()
        n = len(values)
        for q, v in zip((0.5, 0.9, 0.99), got[g]):
            assert v in values
            assert sum(x <= v for x in values) >= (q - 0.01) * n
            assert sum(x >= v for x in values) >= (1 - q - 0.01) * n
        assert got[g][0] <= got[g][1] <= got[g][2]


def test_top_senders_contains_every_heavy_hitter(spark):
    rows = _rows("SELECT message_from, count(*) FROM dialogs WHERE message_from IS NOT NULL GROUP BY 1", "odd")
    total = sum(c for _, c in rows)
    got = {r.message_from: r.approx_messages for r in sketches.approx_top_senders(spark, data_dir("odd")).collect()}
    for sender, c in rows:
        if c >= 0.001 * total:
            assert sender in got and abs(got[sender] - c) <= 0.0001 * total
        if c < 0.0009 * total:
            assert sender not in got
