"""Group engagement reports over the vault.

For the ten oldest groups, how do users who write messages compare with
users who were added?

* writers of a group: users with any logged event in it who sent any
  message anywhere (not a share: they need not have been added, nor have
  written in that group);
* added users of a group: users with at least one exact ``add`` event in
  it, even if they later left;
* conversion: writers as a percentage of added users, exact and rounded
  half up to one place; it can exceed 100, and is NULL without writers.

The ten oldest groups are picked first with a distributed top-k (a bounded
ten-row result, so broadcasting it is safe) and semi-joined into both
branches, so neither branch aggregates groups the report drops.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vaultspark.functions.keys import hash_key, hash_key_sql
from vaultspark.functions.numeric import half_up_percent_sql, ratio_percent
from vaultspark.operators.vault import Batch
from vaultspark.plans.build import vault_frames
from vaultspark.sources.tables import read_all_staging

ADD_EVENT = "add"
OLDEST_GROUPS = 10

GROUP_KEY = "hk_group_id"
USER_KEY = "hk_user_id"
ACTIVITY_KEY = "hk_l_user_group_activity"


def oldest_groups_of(h_groups: DataFrame, n: int = OLDEST_GROUPS) -> DataFrame:
    """The ``n`` earliest-registered groups (NULL times last, ties by group id), with their position."""
    top = h_groups.orderBy(F.asc_nulls_last("registration_dt"), F.asc("group_id")).limit(n)
    ranked = top.select(
        GROUP_KEY,
        "group_id",
        "registration_dt",
        F.row_number().over(_position_window()).alias("position"),
    )
    return ranked


def _position_window():
    return Window.orderBy(F.asc_nulls_last("registration_dt"), F.asc("group_id"))


def writers_per_group(l_uga: DataFrame, l_user_message: DataFrame, groups: DataFrame | None = None) -> DataFrame:
    """``(hk_group_id, cnt_users_in_group_with_messages)`` for groups with at least one writer.

    The activity link holds one row per (user, group) pair, so counting its
    rows per group after the semi join counts distinct users, with a
    map-side partial count instead of a distinct aggregate.
    """
    activity = l_uga.select(USER_KEY, GROUP_KEY)
    if groups is not None:
        activity = activity.join(F.broadcast(groups.select(GROUP_KEY)), GROUP_KEY, "left_semi")
    senders = l_user_message.select(USER_KEY).distinct()
    return (
        activity.join(senders, USER_KEY, "left_semi")
        .groupBy(GROUP_KEY)
        .agg(F.count(F.lit(1)).alias("cnt_users_in_group_with_messages"))
    )


def added_users_per_group(
    l_uga: DataFrame, s_auth_history: DataFrame, groups: DataFrame | None = None, event: str = ADD_EVENT
) -> DataFrame:
    """``(hk_group_id, cnt_added_users)``: distinct users with an exact ``event`` row in the group."""
    activity = l_uga.select(ACTIVITY_KEY, USER_KEY, GROUP_KEY)
    if groups is not None:
        activity = activity.join(F.broadcast(groups.select(GROUP_KEY)), GROUP_KEY, "left_semi")
    added_links = s_auth_history.where(F.col("event") == F.lit(event)).select(ACTIVITY_KEY).distinct()
    return (
        activity.join(added_links, ACTIVITY_KEY, "left_semi")
        .groupBy(GROUP_KEY)
        .agg(F.count(F.lit(1)).alias("cnt_added_users"))
    )


def conversion(added: DataFrame, writers: DataFrame) -> DataFrame:
    """Added users left-joined to writers, with writers as a percentage of added users."""
    joined = added.join(writers, GROUP_KEY, "left")
    return joined.select(
        GROUP_KEY,
        "cnt_added_users",
        "cnt_users_in_group_with_messages",
        ratio_percent("cnt_users_in_group_with_messages", "cnt_added_users").alias("group_conversion"),
    )


def group_reports(vault: dict[str, DataFrame], n: int = OLDEST_GROUPS) -> dict[str, DataFrame]:
    """The three reports over one vault (stored or in memory)."""
    top = oldest_groups_of(vault["h_groups"], n)
    writers_all = writers_per_group(vault["l_user_group_activity"], vault["l_user_message"])
    added_top = added_users_per_group(vault["l_user_group_activity"], vault["s_auth_history"], top)
    writers_top = writers_per_group(vault["l_user_group_activity"], vault["l_user_message"], top)
    conv = conversion(added_top, writers_top)
    return {
        "writers": writers_all.orderBy("cnt_users_in_group_with_messages", GROUP_KEY),
        "added": added_top.orderBy("cnt_added_users", GROUP_KEY),
        "conversion": conv.orderBy(F.desc_nulls_last("group_conversion"), F.asc(GROUP_KEY)),
    }


def _fresh_vault(spark: SparkSession, data_dir: str, batch: Batch = Batch()) -> dict[str, DataFrame]:
    return vault_frames(read_all_staging(spark, data_dir), batch)


def oldest_group_ids(chat_groups: DataFrame, n: int = OLDEST_GROUPS) -> DataFrame:
    """Business keys of the ``n`` oldest groups, by the hub's rule (earliest non-NULL time, NULL last, ties by id)."""
    first = chat_groups.where(F.col("id").isNotNull()).groupBy("id").agg(F.min("registration_dt").alias("_reg"))
    return first.orderBy(F.asc_nulls_last("_reg"), F.asc("id")).limit(n).select("id")


def _staged_parts(staging: dict[str, DataFrame]):
    users = staging["users"].select(F.col("id").alias("user_id")).where(F.col("user_id").isNotNull()).distinct()
    known = users.hint("shuffle_hash")  # the event log is far larger, and would be sorted otherwise
    groups = staging["chat_groups"].select(F.col("id").alias("group_id")).where(F.col("group_id").isNotNull()).distinct()
    senders = staging["dialogs"].select(F.col("message_from").alias("user_id")).where(F.col("user_id").isNotNull()).distinct()
    writers = users.join(senders, "user_id", "left_semi").hint("shuffle_hash")
    log = staging["group_log"].where(F.col("user_id").isNotNull() & F.col("group_id").isNotNull()).select("group_id", "user_id", "event")

    def writers_of(events: DataFrame) -> DataFrame:
        pairs = events.select("group_id", "user_id").distinct().join(writers, "user_id", "left_semi")
        return pairs.groupBy("group_id").agg(F.count(F.lit(1)).alias("cnt_users_in_group_with_messages"))

    def added_of(events: DataFrame) -> DataFrame:
        pairs = events.where(F.col("event") == F.lit(ADD_EVENT)).select("group_id", "user_id").distinct().join(known, "user_id", "left_semi")
        return pairs.groupBy("group_id").agg(F.count(F.lit(1)).alias("cnt_added_users"))

    return log, groups, writers_of, added_of


def _keyed(df: DataFrame) -> DataFrame:
    return df.select(hash_key("group_id").alias(GROUP_KEY), *[c for c in df.columns if c != "group_id"])


def staged_reports(staging: dict[str, DataFrame], n: int = OLDEST_GROUPS) -> dict[str, DataFrame]:
    """The three reports straight from staging, for a vault that would be built from it in one batch.

    A user or group is known exactly when its id is in the users or groups
    table, which is what the hubs hold after a one-batch build, so counting
    distinct (group, user) pairs of the event log gives the same numbers as
    counting link rows.  The oldest groups are picked first and only their
    events are read; nothing but the final group keys is hashed.
    """
    log, groups, writers_of, added_of = _staged_parts(staging)
    top = F.broadcast(oldest_group_ids(staging["chat_groups"], n).select(F.col("id").alias("group_id")))
    top_log = log.join(top, "group_id", "left_semi")
    added = _keyed(added_of(top_log))
    conv = conversion(added, _keyed(writers_of(top_log)))
    return {
        "writers": _keyed(writers_of(log.join(groups, "group_id", "left_semi"))).orderBy("cnt_users_in_group_with_messages", GROUP_KEY),
        "added": added.orderBy("cnt_added_users", GROUP_KEY),
        "conversion": conv.orderBy(F.desc_nulls_last("group_conversion"), F.asc(GROUP_KEY)),
    }


def staged_conversion_all_groups(staging: dict[str, DataFrame]) -> DataFrame:
    """The conversion measure for every known group with added users, by group id."""
    log, groups, writers_of, added_of = _staged_parts(staging)
    known = log.join(groups, "group_id", "left_semi")
    joined = added_of(known).join(writers_of(known), "group_id", "left")
    return joined.select(
        "group_id",
        "cnt_added_users",
        "cnt_users_in_group_with_messages",
        ratio_percent("cnt_users_in_group_with_messages", "cnt_added_users").alias("group_conversion"),
    )


def report_group_writers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per group, users with any logged event there who sent any message anywhere."""
    return staged_reports(read_all_staging(spark, data_dir))["writers"]


def report_group_added_users(spark: SparkSession, data_dir: str, n: int = OLDEST_GROUPS) -> DataFrame:
    """For the ``n`` oldest groups, users with at least one add event, even if they later left."""
    return staged_reports(read_all_staging(spark, data_dir), n)["added"]


def report_group_conversion(spark: SparkSession, data_dir: str, n: int = OLDEST_GROUPS) -> DataFrame:
    """Flagship: for the ``n`` oldest groups, writers as a percentage of added users."""
    return staged_reports(read_all_staging(spark, data_dir), n)["conversion"]


def oldest_groups(spark: SparkSession, data_dir: str, n: int = OLDEST_GROUPS) -> DataFrame:
    """The ``n`` earliest-registered groups with a deterministic tie rule."""
    vault = _fresh_vault(spark, data_dir)
    return oldest_groups_of(vault["h_groups"], n).select("group_id", "registration_dt", F.col("position").cast("int"))


def group_conversion_all_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The conversion measure for every group with added users, not only the oldest ten."""
    return staged_conversion_all_groups(read_all_staging(spark, data_dir))


# ---- comparison queries (DuckDB over the typed tables) --------------------
_HK_GROUP = hash_key_sql("group_id")

_KNOWN = """
known_users AS (SELECT DISTINCT id FROM users),
known_groups AS (SELECT DISTINCT id FROM chat_groups),
activity AS (
  SELECT DISTINCT user_id, group_id FROM group_log
  WHERE user_id IN (SELECT id FROM known_users) AND group_id IN (SELECT id FROM known_groups)
),
writers AS (SELECT DISTINCT message_from AS user_id FROM dialogs WHERE message_from IN (SELECT id FROM known_users)),
writer_counts AS (
  SELECT group_id, count(*) AS cnt_users_in_group_with_messages
  FROM activity WHERE user_id IN (SELECT user_id FROM writers) GROUP BY group_id
),
added_counts AS (
  SELECT group_id, count(DISTINCT user_id) AS cnt_added_users FROM group_log
  WHERE event = 'add' AND user_id IN (SELECT id FROM known_users) AND group_id IN (SELECT id FROM known_groups)
  GROUP BY group_id
),
oldest AS (
  SELECT id AS group_id FROM chat_groups GROUP BY id
  ORDER BY min(registration_dt) ASC NULLS LAST, id LIMIT 10
)"""

REPORT_GROUP_WRITERS_SQL = f"""
WITH {_KNOWN}
SELECT {_HK_GROUP} AS hk_group_id, cnt_users_in_group_with_messages FROM writer_counts
"""

REPORT_GROUP_ADDED_USERS_SQL = f"""
WITH {_KNOWN}
SELECT {_HK_GROUP} AS hk_group_id, cnt_added_users
FROM added_counts WHERE group_id IN (SELECT group_id FROM oldest)
"""

REPORT_GROUP_CONVERSION_SQL = f"""
WITH {_KNOWN}
SELECT {_HK_GROUP} AS hk_group_id, a.cnt_added_users, w.cnt_users_in_group_with_messages,
       {half_up_percent_sql('w.cnt_users_in_group_with_messages', 'a.cnt_added_users')} AS group_conversion
FROM added_counts a LEFT JOIN writer_counts w USING (group_id)
WHERE a.group_id IN (SELECT group_id FROM oldest)
"""

OLDEST_GROUPS_SQL = """
SELECT id AS group_id, min(registration_dt) AS registration_dt,
       CAST(row_number() OVER (ORDER BY min(registration_dt) ASC NULLS LAST, id) AS INTEGER) AS position
FROM chat_groups GROUP BY id
ORDER BY min(registration_dt) ASC NULLS LAST, id LIMIT 10
"""

GROUP_CONVERSION_ALL_GROUPS_SQL = f"""
WITH {_KNOWN}
SELECT a.group_id, a.cnt_added_users, w.cnt_users_in_group_with_messages,
       {half_up_percent_sql('w.cnt_users_in_group_with_messages', 'a.cnt_added_users')} AS group_conversion
FROM added_counts a LEFT JOIN writer_counts w USING (group_id)
"""
