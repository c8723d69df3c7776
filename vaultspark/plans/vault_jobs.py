"""Vault load jobs: each hub, link and satellite load, and whole builds, into a store.

Every job takes the folder of typed staging tables, loads into a fresh
store under the session's checkpoint directory and returns what it stored,
read back.  A data team runs the same functions against its own store by
calling ``build_vault`` with a ``TableStore`` at a fixed location.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vaultspark.functions.keys import hash_key_sql
from vaultspark.model import L_USER_GROUP_ACTIVITY, LINKS, LOAD_ORDER, TABLES
from vaultspark.operators.store import TableStore
from vaultspark.operators.vault import Batch
from vaultspark.plans.build import LoadResult, build_vault, read_vault
from vaultspark.session import join_path, new_workspace
from vaultspark.sources.schemas import STAGING_SPECS
from vaultspark.sources.tables import read_all_staging, read_landing_lines

#: The tables a single-table load needs loaded first, then the table itself.
UPSTREAM = {
    "h_users": ("h_users",),
    "h_groups": ("h_groups",),
    "h_dialogs": ("h_dialogs",),
    "l_user_message": ("h_users", "h_dialogs", "l_user_message"),
    "l_groups_dialogs": ("h_groups", "h_dialogs", "l_groups_dialogs"),
    "l_admins": ("h_users", "h_groups", "l_admins"),
    "l_user_group_activity": ("h_users", "h_groups", "l_user_group_activity"),
    "s_admins": ("h_users", "h_groups", "l_admins", "s_admins"),
    "s_user_socdem": ("h_users", "s_user_socdem"),
    "s_user_chatinfo": ("h_users", "s_user_chatinfo"),
    "s_group_name": ("h_groups", "s_group_name"),
    "s_group_private_status": ("h_groups", "s_group_private_status"),
    "s_dialog_info": ("h_dialogs", "s_dialog_info"),
    "s_auth_history": ("h_users", "h_groups", "l_user_group_activity", "s_auth_history"),
}

RESULT_SCHEMA = T.StructType([T.StructField("table_name", T.StringType(), False), T.StructField("rows_added", T.LongType(), False)])


def new_store(spark: SparkSession, name: str = "vault") -> TableStore:
    """An empty store in a fresh folder under the session's checkpoint directory."""
    return TableStore(spark, new_workspace(spark, name))


def load_table(spark: SparkSession, data_dir: str, table: str, batch: Batch = Batch()) -> DataFrame:
    """Loads one vault table (and what it depends on) from staging; returns the stored table."""
    store = new_store(spark, table)
    build_vault(store, read_all_staging(spark, data_dir), batch, UPSTREAM[table])
    return store.read(table, TABLES[table].schema)


def results_frame(spark: SparkSession, results: Sequence[LoadResult]) -> DataFrame:
    return spark.createDataFrame([(r.table_name, r.rows_added) for r in results], RESULT_SCHEMA)


def hub_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Registers every user once, keyed by hash, with the first registration time."""
    return load_table(spark, data_dir, "h_users")


def hub_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Registers every group once, keyed by hash, with the first registration time."""
    return load_table(spark, data_dir, "h_groups")


def hub_dialogs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Registers every message once, keyed by hash, with its earliest send time."""
    return load_table(spark, data_dir, "h_dialogs")


def link_user_message(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ties each message to its known sender."""
    return load_table(spark, data_dir, "l_user_message")


def link_groups_dialogs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ties each group message to its known group; direct messages are skipped."""
    return load_table(spark, data_dir, "l_groups_dialogs")


def link_admins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ties each group to its known administrator."""
    return load_table(spark, data_dir, "l_admins")


def link_user_group_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ties each known user to every known group where they have any logged event."""
    return load_table(spark, data_dir, "l_user_group_activity")


def sat_admins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flags each admin link as administrator since the group's registration time."""
    return load_table(spark, data_dir, "s_admins")


def sat_user_socdem(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's country and age, one row per staging line."""
    return load_table(spark, data_dir, "s_user_socdem")


def sat_user_chatinfo(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's display name, one row per staging line."""
    return load_table(spark, data_dir, "s_user_chatinfo")


def sat_group_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each group's name, one row per staging line."""
    return load_table(spark, data_dir, "s_group_name")


def sat_group_private_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each group's privacy flag, one row per staging line."""
    return load_table(spark, data_dir, "s_group_private_status")


def sat_dialog_info(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each message's text and raw sender and recipient ids, one row per staging line."""
    return load_table(spark, data_dir, "s_dialog_info")


def sat_auth_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct membership events of each linked (user, group) pair."""
    return load_table(spark, data_dir, "s_auth_history")


def vault_build(spark: SparkSession, data_dir: str, batch: Batch = Batch()) -> DataFrame:
    """Builds all fourteen tables in dependency order; one row per table with the rows it added."""
    store = new_store(spark)
    return results_frame(spark, build_vault(store, read_all_staging(spark, data_dir), batch))


def vault_rebuild_into(store: TableStore, staging: dict[str, DataFrame], batch: Batch = Batch()) -> DataFrame:
    """Empties every vault table of ``store`` and loads it fresh from ``staging``.

    Staging tables are inputs only and are never dropped or emptied.
    """
    build_vault(store, staging, batch, rebuild=True)
    rows = [(name, store.row_count(name)) for name in LOAD_ORDER]
    schema = T.StructType([T.StructField("table_name", T.StringType(), False), T.StructField("rows_after", T.LongType(), False)])
    return store.spark.createDataFrame(rows, schema)


def resume_build(store: TableStore, staging: dict[str, DataFrame], batch: Batch = Batch()) -> DataFrame:
    """Finishes a build of ``batch`` that stopped part-way; one row per table with its total rows."""
    build_vault(store, staging, batch)
    rows = [(name, store.row_count(name)) for name in LOAD_ORDER]
    schema = T.StructType([T.StructField("table_name", T.StringType(), False), T.StructField("rows_total", T.LongType(), False)])
    return store.spark.createDataFrame(rows, schema)


def incremental_counts(store: TableStore, batches: Sequence[tuple[dict[str, DataFrame], Batch]]) -> list[dict[str, int]]:
    """Appends each batch in turn; the row count of every table after each batch."""
    counts = []
    for staging, batch in batches:
        build_vault(store, staging, batch)
        counts.append({name: store.row_count(name) for name in LOAD_ORDER})
    return counts


# ---- comparison queries (DuckDB over the typed tables) --------------------
def _hk(*exprs: str) -> str:
    return hash_key_sql(*exprs)


_LOAD = "TIMESTAMP '2024-02-01 00:00:00' AS load_dt, 's3' AS load_src"

HUB_USERS_SQL = f"""
SELECT {_hk('id')} AS hk_user_id, id AS user_id, min(registration_dt) AS registration_dt, {_LOAD}
FROM users GROUP BY id
"""

HUB_GROUPS_SQL = f"""
SELECT {_hk('id')} AS hk_group_id, id AS group_id, min(registration_dt) AS registration_dt, {_LOAD}
FROM chat_groups GROUP BY id
"""

HUB_DIALOGS_SQL = f"""
SELECT {_hk('message_id')} AS hk_message_id, message_id, min(message_ts) AS message_ts, {_LOAD}
FROM dialogs GROUP BY message_id
"""

LINK_USER_MESSAGE_SQL = f"""
SELECT {_hk(_hk('message_id'), _hk('message_from'))} AS hk_l_user_message,
       {_hk('message_from')} AS hk_user_id, {_hk('message_id')} AS hk_message_id, {_LOAD}
FROM (SELECT DISTINCT message_id, message_from FROM dialogs WHERE message_from IN (SELECT id FROM users))
"""

LINK_GROUPS_DIALOGS_SQL = f"""
SELECT {_hk(_hk('message_group'), _hk('message_id'))} AS hk_l_groups_dialogs,
       {_hk('message_id')} AS hk_message_id, {_hk('message_group')} AS hk_group_id, {_LOAD}
FROM (SELECT DISTINCT message_group, message_id FROM dialogs WHERE message_group IN (SELECT id FROM chat_groups))
"""

LINK_ADMINS_SQL = f"""
SELECT {_hk(_hk('id'), _hk('admin_id'))} AS hk_l_admin_id,
       {_hk('admin_id')} AS hk_user_id, {_hk('id')} AS hk_group_id, {_LOAD}
FROM (SELECT DISTINCT id, admin_id FROM chat_groups WHERE admin_id IN (SELECT id FROM users))
"""

LINK_USER_GROUP_ACTIVITY_SQL = f"""
SELECT {_hk(_hk('user_id'), _hk('group_id'))} AS hk_l_user_group_activity,
       {_hk('user_id')} AS hk_user_id, {_hk('group_id')} AS hk_group_id, {_LOAD}
FROM (SELECT DISTINCT user_id, group_id FROM group_log
      WHERE user_id IN (SELECT id FROM users) AND group_id IN (SELECT id FROM chat_groups))
"""

SAT_ADMINS_SQL = f"""
WITH admin_links AS (SELECT DISTINCT id, admin_id FROM chat_groups WHERE admin_id IN (SELECT id FROM users)),
     group_hub AS (SELECT id, min(registration_dt) AS registration_dt FROM chat_groups GROUP BY id)
SELECT {_hk(_hk('a.id'), _hk('a.admin_id'))} AS hk_admin_id, true AS is_admin, g.registration_dt AS admin_from, {_LOAD}
FROM admin_links a JOIN group_hub g ON a.id = g.id
"""

SAT_USER_SOCDEM_SQL = f"""
SELECT {_hk('id')} AS hk_user_id, country, age, {_LOAD} FROM users
"""

SAT_USER_CHATINFO_SQL = f"""
SELECT {_hk('id')} AS hk_user_id, chat_name, {_LOAD} FROM users
"""

SAT_GROUP_NAME_SQL = f"""
SELECT {_hk('id')} AS hk_group_id, group_name, {_LOAD} FROM chat_groups
"""

SAT_GROUP_PRIVATE_STATUS_SQL = f"""
SELECT {_hk('id')} AS hk_group_id, is_private, {_LOAD} FROM chat_groups
"""

SAT_DIALOG_INFO_SQL = f"""
SELECT {_hk('message_id')} AS hk_message_id, message, message_from, message_to, {_LOAD} FROM dialogs
"""

SAT_AUTH_HISTORY_SQL = f"""
SELECT DISTINCT {_hk(_hk('user_id'), _hk('group_id'))} AS hk_l_user_group_activity,
       user_id_from, event, datetime AS event_dt, {_LOAD}
FROM group_log WHERE user_id IN (SELECT id FROM users) AND group_id IN (SELECT id FROM chat_groups)
"""

def vault_row_counts_sql(users: str = "users", chat_groups: str = "chat_groups", dialogs: str = "dialogs", group_log: str = "group_log") -> str:
    """DuckDB: ``(table_name, n)``, the rows each table of a one-batch build holds, from the given relations."""

    def on(sql: str) -> str:
        for name, rel in (("chat_groups", chat_groups), ("group_log", group_log), ("dialogs", dialogs), ("users", users)):
            sql = sql.replace(f"FROM {name}", f"FROM {rel}").replace(f"FROM {name})", f"FROM {rel})")
        return sql

    return f"""
SELECT 'h_users' AS table_name, count(DISTINCT id) AS n FROM {users}
UNION ALL SELECT 'h_groups', count(DISTINCT id) FROM {chat_groups}
UNION ALL SELECT 'h_dialogs', count(DISTINCT message_id) FROM {dialogs}
UNION ALL SELECT 'l_user_message', count(*) FROM ({on(LINK_USER_MESSAGE_SQL)})
UNION ALL SELECT 'l_groups_dialogs', count(*) FROM ({on(LINK_GROUPS_DIALOGS_SQL)})
UNION ALL SELECT 'l_admins', count(*) FROM ({on(LINK_ADMINS_SQL)})
UNION ALL SELECT 'l_user_group_activity', count(*) FROM ({on(LINK_USER_GROUP_ACTIVITY_SQL)})
UNION ALL SELECT 's_admins', count(*) FROM ({on(SAT_ADMINS_SQL)})
UNION ALL SELECT 's_user_socdem', count(*) FROM {users}
UNION ALL SELECT 's_user_chatinfo', count(*) FROM {users}
UNION ALL SELECT 's_group_name', count(*) FROM {chat_groups}
UNION ALL SELECT 's_group_private_status', count(*) FROM {chat_groups}
UNION ALL SELECT 's_dialog_info', count(*) FROM {dialogs}
UNION ALL SELECT 's_auth_history', count(*) FROM ({on(SAT_AUTH_HISTORY_SQL)})
"""


_TABLE_ROWS = vault_row_counts_sql()

VAULT_BUILD_SQL = f"SELECT table_name, n AS rows_added FROM ({_TABLE_ROWS})"
VAULT_REBUILD_SQL = f"SELECT table_name, n AS rows_after FROM ({_TABLE_ROWS})"
VAULT_BUILD_RESTART_SQL = f"SELECT table_name, n AS rows_total FROM ({_TABLE_ROWS})"


def latest_snapshot(satellite: DataFrame, key: str) -> DataFrame:
    """The current view of a snapshot satellite: per key, the distinct rows of its most recent load."""
    attrs = [c for c in satellite.columns if c not in (key, "load_dt", "load_src")]
    newest = satellite.groupBy(key).agg(F.max("load_dt").alias("load_dt"))
    current = satellite.join(newest, [key, "load_dt"], "left_semi")
    return current.select(key, *attrs, "load_dt").distinct()


def sat_latest_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users' country and age as of the most recent load of their satellite."""
    return latest_snapshot(load_table(spark, data_dir, "s_user_socdem"), "hk_user_id")


SAT_LATEST_SNAPSHOT_SQL = f"""
SELECT DISTINCT {_hk('id')} AS hk_user_id, country, age, TIMESTAMP '2024-02-01 00:00:00' AS load_dt FROM users
"""

#: Load time of the second batch in a two-batch load.
SECOND_LOAD_DT = dt.datetime(2024, 2, 2, 0, 0, 0)


def _two_batch_vault(spark: SparkSession, data_dir: str, name: str) -> TableStore:
    """Typed tables as batch one, the delivered lines (staged with their rejects) as batch two, in one store."""
    root = new_workspace(spark, name)
    staging_store = TableStore(spark, join_path(root, "staging"))
    vault = TableStore(spark, join_path(root, "vault"))
    build_vault(vault, read_all_staging(spark, data_dir), Batch())
    from vaultspark.plans.staging_jobs import stage_delivery

    results = stage_delivery(staging_store, read_landing_lines(spark, data_dir))
    failed = [r for r in results if r.error]
    if failed:
        raise RuntimeError("; ".join(f"{r.table}: {r.error}" for r in failed))
    delivered = {spec.table: staging_store.read(spec.table, spec.table_schema) for spec in STAGING_SPECS}
    build_vault(vault, delivered, Batch(load_dt=SECOND_LOAD_DT))
    return vault


def conversion_end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole chain: typed tables as batch one, the delivered lines as batch two, then the report.

    The delivered files are staged with their rejects, both batches are
    appended to one stored vault, and the conversion report reads the
    stored vault.
    """
    from vaultspark.plans.reports import group_reports

    return group_reports(read_vault(_two_batch_vault(spark, data_dir, "conversion_end_to_end")))["conversion"]


#: Tables whose loads set rows aside to be looked up again in later batches, and the keys they are looked up by.
WAITING_KEYS = {link.table: [end.source_col for end in link.ends] for link in LINKS} | {"s_auth_history": [L_USER_GROUP_ACTIVITY.hash_key]}


def vault_set_aside_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows still waiting for a parent after each of two batches (typed tables, then delivered lines), per table.

    Rows without a key are not waiting: no parent can ever resolve them.
    """
    vault = _two_batch_vault(spark, data_dir, "vault_set_aside_backlog")
    rows = []
    for batch in (Batch(), Batch(load_dt=SECOND_LOAD_DT)):
        for table in WAITING_KEYS:
            entry = vault.committed(f"{table}_set_aside", batch.key)
            waiting = 0
            if entry and entry.rows:
                waiting = spark.read.parquet(entry.path).dropna(subset=WAITING_KEYS[table]).count()
            rows.append((table, batch.load_dt, waiting))
    schema = T.StructType(
        [
            T.StructField("table_name", T.StringType(), False),
            T.StructField("load_dt", T.TimestampNTZType(), False),
            T.StructField("waiting_rows", T.LongType(), False),
        ]
    )
    return spark.createDataFrame(rows, schema)


def _conversion_end_to_end_sql() -> str:
    from vaultspark.functions.numeric import half_up_percent_sql
    from vaultspark.plans.staging_jobs import classified_lines_sql
    from vaultspark.sources.schemas import DIALOGS, GROUP_LOG, GROUPS, USERS

    def accepted(spec) -> str:
        return f"SELECT * FROM ({classified_lines_sql(spec)}) WHERE reason IS NULL"

    return f"""
WITH new_users AS ({accepted(USERS)}),
new_groups AS ({accepted(GROUPS)}),
new_dialogs AS ({accepted(DIALOGS)}),
new_log AS ({accepted(GROUP_LOG)}),
known_users AS (SELECT id FROM users UNION SELECT id FROM new_users),
first_groups AS (SELECT id, min(registration_dt) AS registration_dt FROM chat_groups GROUP BY id),
group_hub AS (
  SELECT id, registration_dt FROM first_groups
  UNION ALL
  SELECT id, min(registration_dt) FROM new_groups WHERE id NOT IN (SELECT id FROM first_groups) GROUP BY id
),
log_all AS (SELECT group_id, user_id, event FROM group_log UNION ALL SELECT group_id, user_id, event FROM new_log),
senders AS (SELECT message_from AS user_id FROM dialogs UNION SELECT message_from FROM new_dialogs),
activity AS (
  SELECT DISTINCT user_id, group_id FROM log_all
  WHERE user_id IN (SELECT id FROM known_users) AND group_id IN (SELECT id FROM group_hub)
),
writer_counts AS (
  SELECT group_id, count(*) AS w FROM activity WHERE user_id IN (SELECT user_id FROM senders WHERE user_id IS NOT NULL)
  GROUP BY group_id
),
added_counts AS (
  SELECT group_id, count(DISTINCT user_id) AS a FROM log_all
  WHERE event = 'add' AND user_id IN (SELECT id FROM known_users) AND group_id IN (SELECT id FROM group_hub) GROUP BY group_id
),
oldest AS (SELECT id AS group_id FROM group_hub ORDER BY registration_dt ASC NULLS LAST, id LIMIT 10)
SELECT {_hk('ac.group_id')} AS hk_group_id, ac.a AS cnt_added_users, wc.w AS cnt_users_in_group_with_messages,
       {half_up_percent_sql('wc.w', 'ac.a')} AS group_conversion
FROM added_counts ac LEFT JOIN writer_counts wc USING (group_id)
WHERE ac.group_id IN (SELECT group_id FROM oldest)
"""


CONVERSION_END_TO_END_SQL = _conversion_end_to_end_sql()
