"""Reports: the direct staging plan equals the vault plan, and a hand-checked small case."""

from __future__ import annotations

import datetime as dt

import pytest

from table_helpers import data_dir
from vaultspark.functions.keys import hash_key
from vaultspark.plans import activity, profiles, reports
from vaultspark.plans.build import vault_frames
from vaultspark.plans.reports import group_reports, staged_conversion_all_groups, staged_reports
from vaultspark.sources.schemas import DIALOGS, GROUP_LOG, GROUPS, USERS
from vaultspark.sources.tables import read_all_staging


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_direct_reports_equal_vault_reports(spark):
    staging = read_all_staging(spark, data_dir("odd"))
    direct = staged_reports(staging)
    via_vault = group_reports(vault_frames(staging))
    for name in ("writers", "added", "conversion"):
        assert _rows(direct[name]) == _rows(via_vault[name])


def test_all_groups_conversion_equals_vault_measure(spark):
    from vaultspark.plans.reports import added_users_per_group, conversion, writers_per_group

    staging = read_all_staging(spark, data_dir("odd"))
    vault = vault_frames(staging)
    added = added_users_per_group(vault["l_user_group_activity"], vault["s_auth_history"])
    writers = writers_per_group(vault["l_user_group_activity"], vault["l_user_message"])
    ids = vault["h_groups"].select("hk_group_id", "group_id")
    expected = conversion(added, writers).join(ids, "hk_group_id").drop("hk_group_id")
    got = staged_conversion_all_groups(staging)
    assert _rows(got.select(*expected.columns)) == _rows(expected)


def _ts(s):
    return dt.datetime.fromisoformat(s)


def _small_batch(spark):
    """A clean five-user, five-group batch with one duplicated event and a tie in registration time."""
    users = spark.createDataFrame(
        [(1, "ann", _ts("2021-01-01 00:00:00"), "NO", 30), (2, "bo", _ts("2021-01-02 00:00:00"), "SE", 41),
         (3, "cy", _ts("2021-01-03 00:00:00"), None, None), (4, "di", _ts("2021-01-04 00:00:00"), "FI", 25),
         (5, "ed", _ts("2021-01-05 00:00:00"), "NO", 52)],
        USERS.schema,
    )
    groups = spark.createDataFrame(
        [(10, 1, "chess", _ts("2020-01-01 00:00:00"), False), (20, 2, "hiking", _ts("2020-02-01 00:00:00"), True),
         (30, 1, "books", _ts("2020-03-01 00:00:00"), False), (40, 3, "films", _ts("2020-04-01 00:00:00"), False),
         (50, 3, "jazz", _ts("2020-04-01 00:00:00"), True)],
        GROUPS.schema,
    )
    dialogs = spark.createDataFrame(
        [(100, _ts("2021-03-01 09:00:00"), 1, 2, "hi", 10), (101, _ts("2021-03-01 09:05:00"), 2, 1, "hello", None),
         (102, _ts("2021-03-02 10:00:00"), 1, 3, "again", 50)],
        DIALOGS.schema,
    )
    log = spark.createDataFrame(
        [(10, 1, None, "add", _ts("2021-02-01 00:00:00")), (10, 3, 1, "add", _ts("2021-02-02 00:00:00")),
         (10, 4, None, "add", _ts("2021-02-03 00:00:00")), (10, 4, None, "add", _ts("2021-02-03 00:00:00")),
         (10, 4, None, "leave", _ts("2021-02-04 00:00:00")), (20, 1, None, "create", _ts("2021-02-05 00:00:00")),
         (20, 2, 1, "add", _ts("2021-02-06 00:00:00")), (30, 5, None, "add", _ts("2021-02-07 00:00:00")),
         (40, 2, None, "create", _ts("2021-02-08 00:00:00")), (50, 1, None, "add", _ts("2021-02-09 00:00:00"))],
        GROUP_LOG.schema,
    )
    return {"users": users, "chat_groups": groups, "dialogs": dialogs, "group_log": log}


def _by_group(spark, df):
    ids = spark.createDataFrame([(g,) for g in (10, 20, 30, 40, 50)], "group_id bigint").select("group_id", hash_key("group_id").alias("hk_group_id"))
    return {r[0]: tuple(r[1:]) for r in df.join(ids, "hk_group_id").select("group_id", *[c for c in df.columns if c != "hk_group_id"]).collect()}


def test_hand_checked_conversion(spark):
    staging = _small_batch(spark)
    for reports in (staged_reports(staging, 4), group_reports(vault_frames(staging), 4)):
        conv = _by_group(spark, reports["conversion"])
        # 20: writers need not have been added nor have written there; 30: no writer gives NULL;
        # 10: a duplicate event counts once and a user who left still counts; 50 loses the tie to 40.
        assert conv == {20: (1, 2, 200.0), 10: (3, 1, 33.3), 30: (1, None, None)}
        assert _by_group(spark, reports["writers"])[40] == (1,)
        order = [r.group_conversion for r in reports["conversion"].collect()]
        assert order == [200.0, 33.3, None]
    full = _by_group(spark, staged_reports(staging, 10)["conversion"])
    assert full[50] == (1, 1, 100.0)


def test_percentage_rounds_half_up_exactly(spark):
    from vaultspark.functions.numeric import ratio_percent

    got = spark.createDataFrame([(23, 80), (1, 3), (2, 3), (5, 0)], "a bigint, b bigint").select(ratio_percent("a", "b").alias("p"))
    assert [r.p for r in got.collect()] == [28.8, 33.3, 66.7, None]


@pytest.mark.parametrize(
    "query",
    [reports.report_group_writers, reports.group_conversion_all_groups, activity.conversion_by_privacy, profiles.group_dimension_export],
    ids=lambda q: q.__name__,
)
def test_events_are_not_sorted_to_find_known_users(spark, capsys, query):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as for more users than fit a broadcast
    try:
        query(spark, data_dir("odd")).explain("simple")
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert "ShuffledHashJoin [user_id" in capsys.readouterr().out
