"""Membership survival, records of users and campaign groups against DuckDB and plain replays."""

from __future__ import annotations

import datetime as dt

import pytest

from table_helpers import assert_same_rows, data_dir, duck_rows
from vaultspark.plans import access_requests, campaigns, retention


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_membership_survival_matches_sql(spark, folder):
    assert_same_rows(retention.membership_survival(spark, data_dir(folder)), duck_rows(retention.MEMBERSHIP_SURVIVAL_SQL, data_dir(folder)))


def test_stays_at_the_same_moment_and_repeated_events(spark):
    day = lambda n: dt.datetime(2021, 1, n)
    log = [
        (1, 1, None, "leave", day(1)), (1, 1, 5, "add", day(2)), (1, 1, None, "add", day(3)), (1, 1, None, "leave", day(3)), (1, 1, None, "leave", day(4)),
        (1, 1, None, "add", day(5)), (1, 1, None, "leave", day(5)), (1, 1, None, "add", day(6)), (1, 1, None, "add", day(6)), (1, 2, None, "Add", day(1)),
    ]
    rows = spark.createDataFrame(log, "group_id bigint, user_id bigint, user_id_from bigint, event string, datetime timestamp_ntz")
    stays = retention.membership_stays(rows).orderBy("started").collect()
    assert [tuple(s) for s in stays] == [(1, 1, day(2), day(3), True), (1, 1, day(5), day(5), False), (1, 1, day(6), None, False)]


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_user_records_match_sql(spark, folder):
    got = access_requests.export_user_records(spark, data_dir(folder)).collect()
    expected = duck_rows(access_requests.EXPORT_USER_RECORDS_SQL, data_dir(folder))
    assert len(got) > 0 and sorted(map(str, map(tuple, got))) == sorted(map(str, expected))


def test_other_users_in_a_request_change_nothing(spark):
    one = access_requests.export_user_records(spark, data_dir("odd"), lambda c: c == 100)
    all_of_them = access_requests.export_user_records(spark, data_dir("odd")).where("user_id = 100")
    assert sorted(map(str, one.collect())) == sorted(map(str, all_of_them.collect()))


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_campaign_groups_equal_a_replay(spark, folder):
    pairs = duck_rows(
        "SELECT DISTINCT group_id, user_id FROM group_log WHERE group_id IN (SELECT id FROM chat_groups) AND user_id IN (SELECT id FROM users)"
        " AND user_id IN (SELECT message_from FROM dialogs)",
        data_dir(folder),
    )
    audience, reached, expected = {}, set(), []
    for group, user in pairs:
        audience.setdefault(group, set()).add(user)
    while len(expected) < 25 and (best := min((-len(users - reached), group) for group, users in audience.items()))[0]:
        reached |= audience[best[1]]
        expected.append((len(expected) + 1, best[1], len(audience[best[1]]), -best[0], len(reached)))
    assert [tuple(r) for r in campaigns.campaign_groups(spark, data_dir(folder), 25).orderBy("pick").collect()] == expected
    assert [tuple(r) for r in campaigns.campaign_groups(spark, data_dir(folder)).orderBy("pick").collect()] == expected[:10]
