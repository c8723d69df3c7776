"""Exact order statistics and sessions without putting a hot group in one task.

``lower_median`` ranks values within their group through a global range
sort: rows are range-partitioned by (group, value) across all tasks, each
task numbers its rows, and a small per-(group, partition) count table
turns local positions into exact ranks.  A group that holds a third of all
rows is spread over many tasks like any other.

``sessions`` splits each entity's events by calendar day, finds sessions
inside each day with a window over that day only, and then merges only the
first and last session of each day across day boundaries.  The merge step
sees at most two rows per entity and day, whatever the entity's volume.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vaultspark.functions.timeutil import micros_to_ntz, ntz_micros


def lower_median(df: DataFrame, group_cols: Sequence[str], value_col: str, partitions: int | None = None) -> DataFrame:
    """Per group, the value at position ``ceil(n / 2)`` of its ascending values, and ``n``.

    Returns ``(*group_cols, value_col, _n)``.  NULL values are ignored.
    """
    groups = list(group_cols)
    values = df.select(*groups, value_col).where(F.col(value_col).isNotNull())
    n_parts = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = (
        values.repartitionByRange(n_parts, *groups, value_col)
        .sortWithinPartitions(*groups, value_col)
        .select(*groups, value_col, F.spark_partition_id().alias("_part"), F.monotonically_increasing_id().alias("_pos"))
    )
    per_part = ordered.groupBy(*groups, "_part").agg(F.min("_pos").alias("_first"), F.count(F.lit(1)).alias("_rows"))
    earlier = Window.partitionBy(*groups).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(*groups)
    offsets = per_part.select(
        *groups,
        "_part",
        "_first",
        F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_offset"),
        F.sum("_rows").over(whole).alias("_n"),
    )
    ranked = ordered.join(offsets, [*groups, "_part"]).select(
        *groups, value_col, "_n", (F.col("_pos") - F.col("_first") + F.col("_offset") + 1).alias("_rank")
    )
    return ranked.where(F.col("_rank") == F.ceil(F.col("_n") / 2)).select(*groups, value_col, "_n")


def sessions(events: DataFrame, entity: str, ts: str, item: str, gap_seconds: int) -> DataFrame:
    """Sessions of each entity: consecutive events at most ``gap_seconds`` apart.

    ``events`` holds one row per (entity, item) with its time.  Returns
    ``(entity, session_start, session_end, items)``.
    """
    gap = gap_seconds * 1_000_000
    day = F.to_date(F.col(ts))
    e = events.select(entity, item, ts, ntz_micros(ts).alias("_t"), day.alias("_day"))
    within_day = Window.partitionBy(entity, "_day").orderBy("_t", item)
    starts = e.withColumn("_prev", F.lag("_t").over(within_day)).withColumn(
        "_new", F.when(F.col("_prev").isNull() | (F.col("_t") - F.col("_prev") > gap), 1).otherwise(0)
    )
    local = starts.withColumn("_local", F.sum("_new").over(within_day.rowsBetween(Window.unboundedPreceding, 0)))
    local_sessions = local.groupBy(entity, "_day", "_local").agg(
        F.min("_t").alias("_start"), F.max("_t").alias("_end"), F.count(F.lit(1)).alias("_items")
    )
    per_day = Window.partitionBy(entity, "_day")
    marked = local_sessions.withColumn("_last", F.max("_local").over(per_day))
    boundary = (F.col("_local") == 1) | (F.col("_local") == F.col("_last"))
    interior = marked.where(~boundary).select(entity, "_start", "_end", "_items")
    edges = marked.where(boundary)
    across = Window.partitionBy(entity).orderBy("_start")
    merged = (
        edges.withColumn("_prev_end", F.lag("_end").over(across))
        .withColumn("_new", F.when(F.col("_prev_end").isNull() | (F.col("_start") - F.col("_prev_end") > gap), 1).otherwise(0))
        .withColumn("_chain", F.sum("_new").over(across.rowsBetween(Window.unboundedPreceding, 0)))
        .groupBy(entity, "_chain")
        .agg(F.min("_start").alias("_start"), F.max("_end").alias("_end"), F.sum("_items").alias("_items"))
        .select(entity, "_start", "_end", "_items")
    )
    out = interior.unionByName(merged)
    return out.select(
        entity,
        micros_to_ntz("_start").alias("session_start"),
        micros_to_ntz("_end").alias("session_end"),
        F.col("_items").cast("bigint").alias("items"),
    )
