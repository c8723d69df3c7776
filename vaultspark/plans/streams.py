"""Streaming jobs run over the given tables read as file streams.

Each job streams its table from the folder of tables, processes everything
available, and returns what its sink holds.  Pointing the same functions
in ``vaultspark.streaming.jobs`` at a landing folder that keeps receiving
files runs them continuously; their checkpoints make restarts resume.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vaultspark.plans.build import build_vault, read_vault
from vaultspark.plans.vault_jobs import new_store
from vaultspark.session import join_path, new_workspace
from vaultspark.sources.delimited import accepted_rows, classify_lines, lines_of_kind
from vaultspark.sources.schemas import DIALOGS, GROUP_LOG
from vaultspark.sources.tables import read_all_staging, table_path
from vaultspark.streaming import jobs, sessions

#: Bytes of the files that form a micro-batch when a folder of delivered files is streamed.
BYTES_PER_TRIGGER = 64 << 30


def _paths(spark: SparkSession, name: str) -> tuple[str, str]:
    root = new_workspace(spark, name)
    return join_path(root, "sink"), join_path(root, "checkpoint")


def _table_stream(spark: SparkSession, data_dir: str, table: str, schema) -> DataFrame:
    """The table as a stream, whether it is stored as one file or as a folder of part files.

    Spark streams a single file only through a pattern, so the path's last
    letter is written as one.
    """
    path = table_path(data_dir, table)
    return jobs.file_stream(spark, f"{path[:-1]}[{path[-1]}]", schema, bytes_per_trigger=BYTES_PER_TRIGGER)


def stream_dialogs_dedupe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each message delivered once from a message stream that repeats some messages."""
    sink, checkpoint = _paths(spark, "stream_dialogs_dedupe")
    jobs.dedupe_messages(_table_stream(spark, data_dir, "dialogs", DIALOGS.schema), sink, checkpoint)
    return spark.read.schema(DIALOGS.schema).parquet(sink)


def stream_group_event_counts_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly event counts per group kept current as the event log streams in."""
    sink, checkpoint = _paths(spark, "stream_group_event_counts_hourly")
    jobs.hourly_event_counts(_table_stream(spark, data_dir, "group_log", GROUP_LOG.schema), sink, checkpoint)
    return jobs.current_values(spark, sink, jobs.HOURLY_COUNTS_SCHEMA, ["group_id", "window_start"])


def stream_watermarked_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly event counts per group, each emitted once after a one-day watermark."""
    sink, checkpoint = _paths(spark, "stream_watermarked_counts")
    jobs.watermarked_hourly_counts(_table_stream(spark, data_dir, "group_log", GROUP_LOG.schema), sink, checkpoint)
    return spark.read.schema(jobs.WATERMARKED_COUNTS_SCHEMA).parquet(sink)


def stream_approx_daily_senders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct senders per day, kept current over the message stream."""
    sink, checkpoint = _paths(spark, "stream_approx_daily_senders")
    jobs.daily_distinct_senders(_table_stream(spark, data_dir, "dialogs", DIALOGS.schema), sink, checkpoint)
    return jobs.current_values(spark, sink, jobs.DAILY_SENDERS_SCHEMA, ["day"])


def stream_user_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Senders' message sessions kept equal to the batch sessionization as the message stream arrives."""
    root = new_workspace(spark, "stream_user_sessions")
    sessions.sessionize_senders(_table_stream(spark, data_dir, "dialogs", DIALOGS.schema), root)
    return sessions.current_sessions(spark, root)


def stream_user_sessions_exact_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Senders' sessions over the stored messages and those of two deliveries, all read as one stream.

    A pause of exactly thirty minutes keeps a session open, one microsecond
    more ends it.  Delivered messages are often late and then join, extend or
    merge the sessions of stored ones.
    """
    root = new_workspace(spark, "stream_user_sessions_exact_gap")
    messages = _table_stream(spark, data_dir, "dialogs", DIALOGS.schema)
    for name in ("landing_lines", "redelivery_lines"):
        lines = lines_of_kind(_table_stream(spark, data_dir, name, jobs.LANDING_SCHEMA), DIALOGS)
        messages = messages.unionByName(accepted_rows(classify_lines(lines, DIALOGS), DIALOGS))
    sessions.sessionize_senders(messages, root)
    return sessions.current_sessions(spark, root)


def stream_stage_group_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivered group_log lines validated into staging as they arrive, each accepted line once."""
    root = new_workspace(spark, "stream_stage_group_log")
    accepted, reasons, checkpoint = (join_path(root, p) for p in ("accepted", "reasons", "checkpoint"))
    lines = _table_stream(spark, data_dir, "landing_lines", jobs.LANDING_SCHEMA)
    jobs.stage_event_lines(lines, accepted, reasons, checkpoint)
    return jobs.read_batches(spark, accepted, jobs.STAGED_LOG_SCHEMA)


def stream_link_user_group_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """The user-group activity link kept current from a streamed event log, each key inserted once."""
    store = new_store(spark, "stream_link_hubs")
    build_vault(store, read_all_staging(spark, data_dir), tables=("h_users", "h_groups"))
    hubs = read_vault(store, ("h_users", "h_groups"))
    sink, checkpoint = _paths(spark, "stream_link_user_group_activity")
    stream = _table_stream(spark, data_dir, "group_log", GROUP_LOG.schema)
    jobs.maintain_activity_link(stream, hubs["h_users"], hubs["h_groups"], sink, checkpoint)
    return jobs.read_batches(spark, sink, jobs.LINK_SCHEMA)


def stream_vault_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """The vault of the typed tables, kept current while two deliveries stream in; rows per hub and link before and after."""
    vault, staging, checkpoint = new_store(spark, "streamed_vault"), new_store(spark, "streamed_staging"), _paths(spark, "stream_vault_load")[1]
    build_vault(vault, read_all_staging(spark, data_dir), tables=jobs.STREAMED_TABLES)
    before = {name: vault.row_count(name) for name in jobs.STREAMED_TABLES}
    lines = [_table_stream(spark, data_dir, name, jobs.LANDING_SCHEMA) for name in ("landing_lines", "redelivery_lines")]
    jobs.load_vault(lines[0].unionByName(lines[1]), staging, vault, checkpoint)
    rows = [(name, n, vault.row_count(name)) for name, n in before.items()]
    return spark.createDataFrame(rows, "table_name string, rows_before bigint, rows_after bigint")


# ---- comparison queries (DuckDB over the typed tables) --------------------
STREAM_GROUP_EVENT_COUNTS_HOURLY_SQL = """
SELECT group_id, date_trunc('hour', datetime) AS window_start, count(*) AS events,
       count(*) FILTER (WHERE event = 'add') AS adds, count(*) FILTER (WHERE event = 'leave') AS leaves
FROM group_log WHERE group_id IS NOT NULL AND datetime IS NOT NULL GROUP BY ALL
"""


def _link_sql() -> str:
    from vaultspark.plans.vault_jobs import LINK_USER_GROUP_ACTIVITY_SQL

    return f"SELECT hk_l_user_group_activity, hk_user_id, hk_group_id FROM ({LINK_USER_GROUP_ACTIVITY_SQL})"


STREAM_LINK_USER_GROUP_ACTIVITY_SQL = _link_sql()


def _sessions_sql() -> str:
    from vaultspark.plans.activity import USER_MESSAGE_SESSIONS_SQL

    return USER_MESSAGE_SESSIONS_SQL


STREAM_USER_SESSIONS_SQL = _sessions_sql()
