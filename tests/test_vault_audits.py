"""Vault audits on planted faults, and the latest snapshot among several."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from table_helpers import data_dir
from vaultspark.operators.store import TableStore
from vaultspark.operators.vault import Batch
from vaultspark.plans import audits
from vaultspark.plans.build import build_vault, read_vault
from vaultspark.plans.vault_jobs import latest_snapshot
from vaultspark.session import new_workspace
from vaultspark.sources.tables import read_all_staging


def test_integrity_checks_find_planted_faults(spark):
    store = TableStore(spark, new_workspace(spark, "t_faults"))
    build_vault(store, read_all_staging(spark, data_dir("sf0.001")))
    vault = read_vault(store)
    assert audits.integrity_checks(vault).where("violations <> 0").isEmpty()

    def one_row(table, **values):
        row = vault[table].limit(1)
        for name, value in values.items():
            row = row.withColumn(name, F.lit(value).cast(row.schema[name].dataType))
        return vault[table].unionByName(row)

    faulty = vault | {
        "h_users": one_row("h_users"),
        "s_group_name": one_row("s_group_name", hk_group_id=-1),
        "l_admins": one_row("l_admins", hk_l_admin_id=-2, hk_user_id=None),
    }
    found = {(r.table_name, r.check_name, r.column_name): r.violations for r in audits.integrity_checks(faulty).where("violations <> 0").collect()}
    assert found == {
        ("h_users", "primary_key", "hk_user_id"): 1,
        ("s_group_name", "foreign_key", "hk_group_id"): 1,
        ("l_admins", "not_null", "hk_user_id"): 1,
    }


def test_collision_audit_finds_keys_that_share_a_hash(spark, monkeypatch):
    monkeypatch.setattr(audits, "hash_key", lambda *columns: F.pmod(F.xxhash64(*columns), F.lit(5)))
    found = {}
    for r in audits.hash_collision_audit(spark, data_dir("sf0.001")).collect():
        found[r.table_name] = found.get(r.table_name, 0) + r.business_keys
    staging = read_all_staging(spark, data_dir("sf0.001"))
    assert found["h_users"] == staging["users"].select("id").where("id is not null").distinct().count()
    assert {"h_groups", "h_dialogs", "l_admins", "l_user_message", "l_groups_dialogs", "l_user_group_activity"} <= set(found)


def test_latest_snapshot_is_taken_from_the_last_load(spark):
    staging = read_all_staging(spark, data_dir("sf0.001"))
    older = staging | {"users": staging["users"].withColumn("age", F.lit(1).cast(staging["users"].schema["age"].dataType))}
    store = TableStore(spark, new_workspace(spark, "t_snapshots"))
    tables = ("h_users", "s_user_socdem")
    build_vault(store, older, Batch(load_dt=dt.datetime(2024, 2, 1)), tables)
    build_vault(store, staging, Batch(load_dt=dt.datetime(2024, 2, 2)), tables)
    latest = latest_snapshot(read_vault(store, tables)["s_user_socdem"], "hk_user_id")
    assert {r[0] for r in latest.select("load_dt").distinct().collect()} == {dt.datetime(2024, 2, 2)}
    assert latest.count() == staging["users"].select("id", "country", "age").distinct().count()
