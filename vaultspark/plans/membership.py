"""Jobs on what held at the time: members when they posted, and users' profiles over time."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vaultspark.operators.asof import counts_by_state
from vaultspark.operators.history import AttributeHistory
from vaultspark.plans.vault_jobs import new_store
from vaultspark.sources.delimited import accepted_rows, classify_lines, lines_of_kind
from vaultspark.sources.schemas import DIALOGS, GROUP_LOG, USERS
from vaultspark.sources.tables import read_staging, read_table

#: States of a group's member; leaving wins over joining at the same moment.
MEMBER, LEFT = 1, 2


def posts_by_membership(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per group, how many messages came from members, from people who had left, and from others."""
    log = read_staging(spark, data_dir, GROUP_LOG).where("group_id IS NOT NULL AND user_id IS NOT NULL AND datetime IS NOT NULL")
    state = F.when(F.col("event") == "add", MEMBER).when(F.col("event") == "leave", LEFT)
    changes = log.select(F.col("group_id").alias("key"), F.col("user_id").alias("owner"), F.col("datetime").alias("at"), state.alias("state")).where("state IS NOT NULL")
    sent = read_staging(spark, data_dir, DIALOGS).where("message_ts IS NOT NULL AND message_from IS NOT NULL AND message_group IS NOT NULL")
    first = sent.groupBy("message_id").agg(F.min(F.struct("message_ts", "message_from", "message_group")).alias("m"))
    posts = first.select(F.col("m.message_group").alias("key"), F.col("m.message_from").alias("owner"), F.col("m.message_ts").alias("at"))
    counts = counts_by_state(changes, posts)
    of = lambda state: F.coalesce(F.sum(F.when(F.col("state") == state, F.col("n"))), F.lit(0))
    return counts.groupBy(F.col("key").alias("group_id")).agg(
        F.sum("n").alias("posts"), of(MEMBER).alias("by_members"), of(LEFT).alias("by_former_members"), of(0).alias("by_outsiders")
    )


#: Load times of the stored users and of the two deliveries after them.
PROFILE_LOADS = (dt.datetime(2024, 2, 1), dt.datetime(2024, 2, 2), dt.datetime(2024, 2, 3))


def profiles(users: DataFrame) -> DataFrame:
    """One profile per user: that of the latest registration; of equal ones the greatest name, country and age."""
    latest = F.max(F.struct("registration_dt", "chat_name", "country", "age")).alias("latest")
    return users.groupBy(F.col("id").alias("user_id")).agg(latest).select("user_id", "latest.chat_name", "latest.country", "latest.age")


def user_profile_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which name, country and age each user had from when until when, over the stored users and two deliveries."""
    attributes = [T.StructField("chat_name", T.StringType()), T.StructField("country", T.StringType()), T.StructField("age", T.LongType())]
    history = AttributeHistory(new_store(spark, "profiles"), "profiles", T.StructField("user_id", T.LongType()), attributes)
    delivered = [lines_of_kind(read_table(spark, data_dir, name), USERS) for name in ("landing_lines", "redelivery_lines")]
    batches = [read_staging(spark, data_dir, USERS), *(accepted_rows(classify_lines(lines, USERS), USERS) for lines in delivered)]
    for users, loaded_at in zip(batches, PROFILE_LOADS):
        history.load(profiles(users), loaded_at)
    return history.periods()


# ---- comparison queries (DuckDB over the typed tables) --------------------
POSTS_BY_MEMBERSHIP_SQL = """
WITH posts AS (
  SELECT message_group AS g, message_from AS u, message_ts AS t FROM dialogs
  WHERE message_ts IS NOT NULL AND message_from IS NOT NULL AND message_group IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY message_id ORDER BY message_ts, message_from, message_group) = 1
),
changes AS (
  SELECT group_id AS g, user_id AS u, datetime AS t, bool_or(event = 'leave') AS gone FROM group_log
  WHERE event IN ('add', 'leave') AND group_id IS NOT NULL AND user_id IS NOT NULL AND datetime IS NOT NULL GROUP BY ALL
),
met AS (SELECT p.g, c.gone FROM posts p ASOF LEFT JOIN changes c ON p.g = c.g AND p.u = c.u AND p.t >= c.t)
SELECT g AS group_id, count(*) AS posts, count(*) FILTER (NOT gone) AS by_members,
       count(*) FILTER (gone) AS by_former_members, count(*) FILTER (gone IS NULL) AS by_outsiders
FROM met GROUP BY g
"""
