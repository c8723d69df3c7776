"""Membership at the time of posting, and profile history, against DuckDB and plain replays."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter

import pytest
from pyspark.sql import types as T

from table_helpers import assert_same_rows, data_dir, duck_rows
from vaultspark.operators.asof import counts_by_state
from vaultspark.operators.history import AttributeHistory
from vaultspark.plans import membership
from vaultspark.plans.vault_jobs import new_store


def test_posts_by_membership_matches_sql(spark):
    assert_same_rows(membership.posts_by_membership(spark, data_dir("odd")), duck_rows(membership.POSTS_BY_MEMBERSHIP_SQL, data_dir("odd")))


def test_a_hot_key_carries_its_state_from_task_to_task(spark):
    rng = random.Random(2)
    keys = [(1, 1)] * 9 + [(1, 2), (2, 1), (3, 7)]  # one owner has most of the rows
    changes = [(*rng.choice(keys), rng.randrange(30_000), rng.randrange(1, 4)) for _ in range(25)]
    posts = [(*rng.choice(keys), rng.randrange(30_000)) for _ in range(4000)]
    expected = Counter()
    for key, owner, at in posts:
        expected[key, max(((t, s) for k, o, t, s in changes if (k, o) == (key, owner) and t <= at), default=(0, 0))[1]] += 1
    frames = spark.createDataFrame(changes, "key bigint, owner bigint, at bigint, state int"), spark.createDataFrame(posts, "key bigint, owner bigint, at bigint")
    got = counts_by_state(*frames).collect()
    assert {(r["key"], r.state): r.n for r in got} == expected


def test_history_equals_a_replay_and_repeats_nothing(spark):
    rng = random.Random(4)
    history = AttributeHistory(new_store(spark, "t_history"), "p", T.StructField("k", T.LongType()), [T.StructField("name", T.StringType()), T.StructField("age", T.LongType())])
    assert history.periods().collect() == []
    open_, closed = {}, []
    for day in (1, 2, 3):
        at = dt.datetime(2024, 2, day)
        batch = {k: (rng.choice(["a", "A", None]), rng.choice([1, None])) for k in range(40) if rng.random() < 0.7}
        for k, new in batch.items():
            if k in open_ and open_[k][0] != new:
                closed.append((k, *open_[k][0], open_[k][1], at))
            if k not in open_ or open_[k][0] != new:
                open_[k] = new, at
        rows = spark.createDataFrame([(k, *v) for k, v in batch.items()], "k bigint, name string, age bigint")
        for _ in range(2):
            history.load(rows, at)
    expected = closed + [(k, *v, since, None) for k, (v, since) in open_.items()]
    assert sorted(map(str, (tuple(r) for r in history.periods().collect()))) == sorted(map(str, expected))
    with pytest.raises(ValueError):
        history.load(rows, dt.datetime(2024, 2, 2, 12))
