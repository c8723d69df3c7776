"""Single building blocks of the toolkit, each run over the whole tables.

These jobs isolate one operator so it can be checked on its own: keys,
calendar tiers, lineage stamps, refused lines, load counts, generated ids
and table recreation.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vaultspark.functions.calendar import calendar_grain, calendar_tier
from vaultspark.functions.keys import hash_key, hash_key_sql
from vaultspark.model import TABLES
from vaultspark.operators.store import TableStore
from vaultspark.operators.vault import Batch
from vaultspark.plans.build import build_vault
from vaultspark.plans.staging_jobs import CLASSIFIED_DELIVERY_SQL, stage_delivery, stage_file_kind
from vaultspark.session import new_workspace
from vaultspark.sources.delimited import classify_delivery
from vaultspark.sources.schemas import GROUP_LOG, STAGING_SPECS, USERS
from vaultspark.sources.tables import read_all_staging, read_landing_lines, read_staging

#: Reference date for the calendar tiers of event dates.
TIER_AS_OF = dt.date(2022, 7, 14)


def user_hash_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct user id with its 60-bit hash key."""
    ids = read_staging(spark, data_dir, USERS).select(F.col("id").alias("user_id")).distinct()
    return ids.select("user_id", hash_key("user_id").alias("hk_user_id"))


def activity_pair_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct (user, group) pair of the event log with its hub keys and the link key hashed from them."""
    pairs = read_staging(spark, data_dir, GROUP_LOG).select("user_id", "group_id").distinct()
    keyed = pairs.select("user_id", "group_id", hash_key("user_id").alias("hk_user_id"), hash_key("group_id").alias("hk_group_id"))
    return keyed.withColumn("hk_l_user_group_activity", hash_key("hk_user_id", "hk_group_id"))


def events_per_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Event log rows per calendar date of their time (time of day dropped; NULL time gives a NULL date)."""
    log = read_staging(spark, data_dir, GROUP_LOG)
    return log.groupBy(F.to_date("datetime").alias("event_date")).agg(F.count(F.lit(1)).alias("rows"))


def event_date_tiers(spark: SparkSession, data_dir: str, as_of: dt.date = TIER_AS_OF) -> DataFrame:
    """Each distinct event date with its calendar tier and grain as of ``as_of``."""
    dates = read_staging(spark, data_dir, GROUP_LOG).select(F.to_date("datetime").alias("event_date")).distinct()
    return dates.select("event_date", calendar_tier("event_date", as_of).alias("tier"), calendar_grain("event_date", as_of).alias("grain"))


def batch_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """The lineage every table of one build carries: one load time and source per batch, with rows per table."""
    store = TableStore(spark, new_workspace(spark, "batch_lineage"))
    build_vault(store, read_all_staging(spark, data_dir), Batch())
    frames = [store.read(name, TABLES[name].schema).select(F.lit(name).alias("table_name"), "load_dt", "load_src") for name in TABLES]
    union = frames[0]
    for f in frames[1:]:
        union = union.unionByName(f)
    return union.groupBy("table_name", "load_dt", "load_src").agg(F.count(F.lit(1)).alias("rows"))


def refused_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every refused delivered line, verbatim, with where it came from."""
    classified = classify_delivery(read_landing_lines(spark, data_dir), STAGING_SPECS)
    return classified.where(F.col("reason").isNotNull()).select("file_path", "line_no", "line")


def accepted_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The result each staging load returns: accepted and refused lines per staging table."""
    store = TableStore(spark, new_workspace(spark, "accepted_row_counts"))
    results = stage_delivery(store, read_landing_lines(spark, data_dir))
    failed = [r for r in results if r.error]
    if failed:
        raise RuntimeError("; ".join(f"{r.table}: {r.error}" for r in failed))
    schema = T.StructType(
        [T.StructField("table_name", T.StringType(), False), T.StructField("accepted", T.LongType(), False), T.StructField("refused", T.LongType(), False)]
    )
    return spark.createDataFrame([(r.table, r.accepted, r.refused) for r in results], schema)


def generated_id_uniqueness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loads the delivered event lines twice into one staging table; rows and distinct generated ids."""
    store = TableStore(spark, new_workspace(spark, "generated_ids"))
    lines = read_landing_lines(spark, data_dir)
    stage_file_kind(store, lines, GROUP_LOG, "first")
    stage_file_kind(store, lines, GROUP_LOG, "second")
    staged = store.read(GROUP_LOG.table, GROUP_LOG.table_schema)
    return staged.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("id").alias("distinct_ids"),
        F.count_if(F.col("id").isNull()).alias("null_ids"),
    )


def recreated_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loads the groups hub, recreates it, and reads it back: empty, with the declared schema."""
    store = TableStore(spark, new_workspace(spark, "recreate"))
    build_vault(store, read_all_staging(spark, data_dir), Batch(), ("h_groups",))
    store.recreate("h_groups")
    return store.read("h_groups", TABLES["h_groups"].schema)


# ---- comparison queries (DuckDB over the typed tables) --------------------
USER_HASH_KEYS_SQL = f"SELECT id AS user_id, {hash_key_sql('id')} AS hk_user_id FROM (SELECT DISTINCT id FROM users)"

ACTIVITY_PAIR_KEYS_SQL = f"""
SELECT user_id, group_id, {hash_key_sql('user_id')} AS hk_user_id, {hash_key_sql('group_id')} AS hk_group_id,
       {hash_key_sql(hash_key_sql('user_id'), hash_key_sql('group_id'))} AS hk_l_user_group_activity
FROM (SELECT DISTINCT user_id, group_id FROM group_log)
"""

EVENTS_PER_DATE_SQL = "SELECT CAST(datetime AS DATE) AS event_date, count(*) AS rows FROM group_log GROUP BY 1"

EVENT_DATE_TIERS_SQL = f"""
WITH d AS (SELECT DISTINCT CAST(datetime AS DATE) AS event_date FROM group_log),
a AS (SELECT event_date, {TIER_AS_OF.year} - year(event_date) AS yb,
             12 * ({TIER_AS_OF.year} - year(event_date)) + {TIER_AS_OF.month} - month(event_date) AS mb FROM d)
SELECT event_date,
       CAST(CASE WHEN yb >= 2 THEN date_trunc('year', event_date) WHEN mb >= 3 THEN date_trunc('month', event_date) ELSE event_date END AS DATE) AS tier,
       CASE WHEN event_date IS NULL THEN NULL WHEN yb >= 2 THEN 'year' WHEN mb >= 3 THEN 'month' ELSE 'day' END AS grain
FROM a
"""

def _lineage_sql() -> str:
    from vaultspark.plans.vault_jobs import vault_row_counts_sql

    return f"SELECT table_name, TIMESTAMP '2024-02-01 00:00:00' AS load_dt, 's3' AS load_src, n AS rows FROM ({vault_row_counts_sql()})"


BATCH_LINEAGE_SQL = _lineage_sql()

REFUSED_LINES_SQL = f"SELECT file_path, line_no, line FROM ({CLASSIFIED_DELIVERY_SQL}) WHERE reason IS NOT NULL"


def _accepted_counts_sql() -> str:
    from vaultspark.plans.staging_jobs import classified_lines_sql

    return " UNION ALL ".join(
        f"SELECT '{s.table}' AS table_name, count(*) FILTER (WHERE reason IS NULL) AS accepted, "
        f"count(*) FILTER (WHERE reason IS NOT NULL) AS refused FROM ({classified_lines_sql(s)})"
        for s in STAGING_SPECS
    )


ACCEPTED_ROW_COUNTS_SQL = _accepted_counts_sql()

GENERATED_ID_UNIQUENESS_SQL = f"""
SELECT 2 * count(*) AS rows, 2 * count(*) AS distinct_ids, 0 AS null_ids
FROM ({CLASSIFIED_DELIVERY_SQL}) WHERE reason IS NULL AND starts_with(regexp_extract(file_path, '[^/]*$'), 'group_log')
"""

RECREATED_TABLE_SQL = "SELECT 1::BIGINT AS hk_group_id, 1::BIGINT AS group_id, NULL::TIMESTAMP AS registration_dt, NULL::TIMESTAMP AS load_dt, NULL::VARCHAR AS load_src WHERE false"

