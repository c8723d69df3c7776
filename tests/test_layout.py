"""Layout laws: date partitions hold only their date, compaction keeps every row,
and upkeep keeps every row of a vault while a hub joined to its satellite moves no rows between tasks."""

from __future__ import annotations

import datetime as dt
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import functions as F
from vaultspark.operators.store import Layout, write_bucketed
from vaultspark.plans.build import read_vault
from vaultspark.session import new_workspace
from vaultspark.sources.schemas import STAGING_SPECS


LOADS = (dt.datetime(2022, 3, 15), dt.datetime(2023, 10, 5), dt.datetime(2023, 10, 20), dt.datetime(2024, 2, 1))
AS_OF = dt.date(2024, 2, 2)


def _files(store):
    root = Path(store.root.removeprefix("file:"))
    return sorted(p.relative_to(root) for p in root.rglob("*") if p.is_file() and not p.name.startswith("."))


def _content(store):
    return {name: sorted(map(str, table.collect())) for name, table in read_vault(store).items()}


def _small_staging(spark):
    """Made-up users, groups, messages and membership events, some with unknown or missing ids."""
    at = dt.datetime(2021, 1, 1)
    rows = {
        "users": [(i, f"user {i}", at, None, i) for i in (1, 2, 3, 3)],
        "chat_groups": [(1, 1, "one", at, True), (2, 9, "two", None, None)],
        "dialogs": [(i, at, i % 5, None, "text", i % 3) for i in range(20)] + [(20, None, None, None, None, None)],
        "group_log": [(i % 3, i % 5, None, "add", at + dt.timedelta(hours=i)) for i in range(60)] + [(None, 1, None, None, None)],
    }
    return {s.table: spark.createDataFrame(rows[s.table], s.schema) for s in STAGING_SPECS}


def test_rows_dealt_by_key_are_not_moved_again_to_be_stored(spark):
    rows = spark.range(0, 10, 1, 2).select(F.lit(1).alias("key"), F.col("id").alias("at"))
    folder = new_workspace(spark, "t_dealt")
    for dealt, tasks in ((False, 1), (True, 2)):
        write_bucketed(rows, Layout("key", "at", 4), f"{folder}/{dealt}", dealt=dealt)
        assert len(list(Path(f"{folder}/{dealt}".removeprefix("file:")).glob("*.parquet"))) == tasks
        assert spark.read.parquet(f"{folder}/{dealt}").count() == 10
