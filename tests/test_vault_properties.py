"""Vault load properties: a repeated load adds no keys, and an erroring link end stores nothing."""

from __future__ import annotations

import datetime as dt
from dataclasses import replace

import pytest

from table_helpers import data_dir
from vaultspark.model import HUB_SATELLITES, L_USER_MESSAGE, LINKS
from vaultspark.operators.store import TableStore
from vaultspark.operators.vault import ERROR, Batch, LinkEnd
from vaultspark.plans import build as build_module
from vaultspark.plans.build import OrphanKeyError, build_vault, read_vault, sat_auth_history_rows
from vaultspark.session import new_workspace
from vaultspark.sources.tables import read_all_staging


def test_second_load_adds_no_keys_and_a_new_snapshot(spark):
    staging = read_all_staging(spark, data_dir("odd"))
    store = TableStore(spark, new_workspace(spark, "t_twice"))
    first = {r.table_name: r.rows_added for r in build_vault(store, staging, Batch())}
    second = {r.table_name: r.rows_added for r in build_vault(store, staging, Batch(load_dt=dt.datetime(2024, 2, 2)))}
    for name in ("h_users", "h_groups", "h_dialogs", *[link.table for link in LINKS]):
        assert second[name] == 0
    for sat in HUB_SATELLITES:
        assert second[sat.table] == first[sat.table]
    assert second["s_admins"] == first["s_admins"]


def test_erroring_link_end_stores_nothing(spark, monkeypatch):
    staging = read_all_staging(spark, data_dir("odd"))
    strict = replace(L_USER_MESSAGE, ends=(L_USER_MESSAGE.ends[0], LinkEnd(L_USER_MESSAGE.ends[1].hub, "message_from", ERROR)))
    monkeypatch.setitem(build_module._LINKS, "l_user_message", strict)
    store = TableStore(spark, new_workspace(spark, "t_strict"))
    build_vault(store, staging, Batch(), ("h_users", "h_dialogs"))
    with pytest.raises(OrphanKeyError):
        build_vault(store, staging, Batch(), ("l_user_message",))
    assert store.row_count("l_user_message") == 0
    assert store.committed("l_user_message", Batch().key) is None


def test_rebuild_forgets_what_was_set_aside(spark):
    staging = read_all_staging(spark, data_dir("odd"))
    few = staging | {"users": staging["users"].where("id % 3 = 0")}
    tables = ("h_users", "h_groups", "l_user_group_activity")
    used, fresh = (TableStore(spark, new_workspace(spark, "t_rebuild")) for _ in range(2))
    build_vault(used, few, tables=tables)
    late = staging | {"group_log": staging["group_log"].limit(0)}
    for store in (used, fresh):
        build_vault(store, late, Batch(load_dt=dt.datetime(2030, 1, 1)), tables=tables, rebuild=True)
    assert read_vault(used, tables)["l_user_group_activity"].count() == read_vault(fresh, tables)["l_user_group_activity"].count() == 0


def test_events_move_once_to_meet_their_links(spark, capsys):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as for more links than fit a broadcast
    try:
        log = read_all_staging(spark, data_dir("odd"))["group_log"]
        links = spark.range(1000).toDF("hk_l_user_group_activity")
        sat_auth_history_rows(log, links, Batch()).explain("simple")
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert capsys.readouterr().out.count("Exchange hashpartitioning") == 2
