"""Layout jobs: the event log by date and by calendar tier."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from vaultspark.operators.layout import compact_by_tier, read_partitioned, tier_summary, write_partitioned_by_date
from vaultspark.session import join_path, new_workspace
from vaultspark.sources.schemas import GROUP_LOG
from vaultspark.sources.tables import read_staging

#: Reference date of the calendar tiers of the event log.
TIER_AS_OF = dt.date(2022, 7, 14)

DATED_LOG_SCHEMA = T.StructType(list(GROUP_LOG.schema.fields) + [T.StructField("event_date", T.DateType(), True)])


def write_date_partitioned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stores the event log partitioned by event date and returns it read back."""
    path = join_path(new_workspace(spark, "group_log_by_date"), "group_log")
    write_partitioned_by_date(read_staging(spark, data_dir, GROUP_LOG), "datetime", path)
    return read_partitioned(spark, path, DATED_LOG_SCHEMA).select(*GROUP_LOG.field_names, "event_date")


def calendar_tier_compaction(spark: SparkSession, data_dir: str, as_of: dt.date = TIER_AS_OF) -> DataFrame:
    """Rewrites the date-partitioned event log into calendar-tier partitions; rows per tier."""
    root = new_workspace(spark, "group_log_tiers")
    by_date = join_path(root, "by_date")
    write_partitioned_by_date(read_staging(spark, data_dir, GROUP_LOG), "datetime", by_date)
    dated = read_partitioned(spark, by_date, DATED_LOG_SCHEMA)
    by_tier = join_path(root, "by_tier")
    compact_by_tier(dated, "event_date", by_tier, as_of)
    tiered_schema = T.StructType(list(DATED_LOG_SCHEMA.fields) + [T.StructField("tier", T.DateType(), True)])
    return tier_summary(read_partitioned(spark, by_tier, tiered_schema), "event_date", as_of)


# ---- comparison queries (DuckDB over the typed tables) --------------------
WRITE_DATE_PARTITIONED_SQL = """
SELECT group_id, user_id, user_id_from, event, datetime, CAST(datetime AS DATE) AS event_date FROM group_log
"""

CALENDAR_TIER_COMPACTION_SQL = f"""
WITH d AS (SELECT CAST(datetime AS DATE) AS d FROM group_log),
a AS (
  SELECT d, {TIER_AS_OF.year} - year(d) AS yb, 12 * ({TIER_AS_OF.year} - year(d)) + {TIER_AS_OF.month} - month(d) AS mb FROM d
)
SELECT CAST(CASE WHEN yb >= 2 THEN date_trunc('year', d) WHEN mb >= 3 THEN date_trunc('month', d) ELSE d END AS DATE) AS tier,
       CASE WHEN d IS NULL THEN NULL WHEN yb >= 2 THEN 'year' WHEN mb >= 3 THEN 'month' ELSE 'day' END AS grain,
       count(*) AS rows
FROM a GROUP BY ALL
"""
