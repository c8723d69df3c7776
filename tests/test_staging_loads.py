"""Loading deliveries: failed and unknown files are reported, and a repeated load stores nothing twice."""

from __future__ import annotations

import pytest

from vaultspark.operators.store import TableStore
from vaultspark.plans.staging_jobs import stage_delivery, stage_file_kind, stored_per_file
from vaultspark.session import new_workspace
from vaultspark.sources.delimited import classify_delivery
from vaultspark.sources.schemas import GROUP_LOG, GROUPS, STAGING_SPECS

# Made-up delivered lines: two groups files, an event log and a file that no table expects.
LINES = [
    ("in/groups_a.csv", 1, "1,1,one,2020-01-01 00:00:00,t"),
    ("in/groups_a.csv", 2, "x,1,two,2020-01-01 00:00:00,t"),
    ("in/groups_b.csv", 1, "3,1,three,2020-01-01 00:00:00,f"),
    ("in/group_log.csv", 1, "1,7,,create,2020-01-01 00:00:00"),
    ("in/group_log.csv", 2, "1,7,,create"),
    ("in/notes.csv", 1, "1,2,3"),
]


@pytest.fixture
def delivery(spark):
    return spark.createDataFrame(LINES, "file_path string, line_no bigint, line string")


def _stop_writes_to(monkeypatch, table):
    append = TableStore.append

    def failing(self, name, *args):
        if name == table:
            raise OSError("made-up disk failure")
        return append(self, name, *args)

    monkeypatch.setattr(TableStore, "append", failing)


def test_counts_come_from_what_was_stored(spark, delivery, monkeypatch):
    store = TableStore(spark, new_workspace(spark, "t_counts"))
    got = {r.file_path: (r.accepted, r.refused) for r in stored_per_file(store, delivery, stage_delivery(store, delivery)).collect()}
    assert got == {"in/groups_a.csv": (1, 1), "in/groups_b.csv": (1, 0), "in/group_log.csv": (1, 1), "in/notes.csv": (0, 1)}


def test_a_file_that_fails_keeps_no_other_out(spark, delivery, monkeypatch):
    append, store = TableStore.append, TableStore(spark, new_workspace(spark, "t_counts"))

    def failing(self, name, rows, *args):
        if name == "chat_groups" and not rows.where("file_path = 'in/groups_b.csv'").isEmpty():
            raise OSError("made-up disk failure")
        return append(self, name, rows, *args)

    def load():
        return {r.file_path: (r.accepted, r.refused) for r in stored_per_file(store, delivery, stage_delivery(store, delivery, batch_key="monday")).collect()}

    whole = {"in/groups_a.csv": (1, 1), "in/groups_b.csv": (1, 0), "in/group_log.csv": (1, 1), "in/notes.csv": (0, 1)}
    with monkeypatch.context() as patched:
        patched.setattr(TableStore, "append", failing)
        assert load() == whole | {"in/groups_b.csv": (None, None)}
    assert load() == load() == whole


@pytest.mark.parametrize("spec, stopped", [(GROUPS, "chat_groups"), (GROUP_LOG, "group_log_reasons"), (GROUP_LOG, "group_log_refused_lines")])
def test_a_stopped_load_is_finished_by_repeating_it(spark, delivery, monkeypatch, spec, stopped):
    store = TableStore(spark, new_workspace(spark, "t_retry"))
    with monkeypatch.context() as patched:
        _stop_writes_to(patched, stopped)
        with pytest.raises(OSError):
            stage_file_kind(store, delivery, spec, "monday")
        assert store.row_count(spec.table) == 0
    first, again = (stage_file_kind(store, delivery, spec, "monday") for _ in range(2))
    assert first == again and first.refused == 1
    assert store.read(spec.table, spec.table_schema).count() == store.row_count(spec.table) == first.accepted
    assert store.row_count(f"{spec.table}_reasons") == store.row_count(f"{spec.table}_refused_lines") == 1


def test_a_delivery_is_classified_in_one_scan(spark, delivery, tmp_path):
    delivery.write.parquet(str(tmp_path / "lines"))
    classified = classify_delivery(spark.read.parquet(str(tmp_path / "lines")), STAGING_SPECS)
    got = {(r.file_path, r.line_no): (r.column_name, r.reason) for r in classified.where("reason IS NOT NULL").collect()}
    assert got == {
        ("in/groups_a.csv", 2): ("id", "bad_type"),
        ("in/group_log.csv", 2): (None, "field_count"),
        ("in/notes.csv", 1): (None, "unknown_file"),
    }
    assert len(classified.inputFiles()) and classified._jdf.queryExecution().executedPlan().toString().count("FileScan") == 1


def test_text_loads_need_no_codec_beyond_the_default(spark):
    store = TableStore(spark, new_workspace(spark, "t_text"))
    assert store.append("lines", spark.createDataFrame([("made-up line",)], "line string"), None, "text") == 1
    assert spark.read.text(store.live_entries("lines")[0].path).first().value == "made-up line"
