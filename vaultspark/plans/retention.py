"""How long members stay in groups, with those who are still there taken into account."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vaultspark.sources.schemas import GROUP_LOG
from vaultspark.sources.tables import read_staging


def membership_stays(log: DataFrame) -> DataFrame:
    """``(group_id, user_id, started, ended, invited)``: every stay of a user in a group; ``ended`` is NULL while it lasts.

    Of events at the same moment, joining comes first.  Joining again during a
    stay and leaving outside one change nothing.
    """
    known = log.where("group_id IS NOT NULL AND user_id IS NOT NULL AND datetime IS NOT NULL AND event IN ('add', 'leave')")
    joins, leaves = F.col("event") == "add", F.col("event") == "leave"
    moments = known.groupBy("group_id", "user_id", "datetime").agg(
        F.bool_or(joins).alias("joins"), F.bool_or(leaves).alias("leaves"), F.bool_or(joins & F.col("user_id_from").isNotNull()).alias("invited")
    )
    in_time = Window.partitionBy("group_id", "user_id").orderBy("datetime")
    outside = F.lag("leaves", 1, True).over(in_time)
    changes = moments.withColumn("outside", outside).withColumn("opens", F.col("joins") & F.col("outside"))
    changes = changes.where(F.col("opens") | (F.col("leaves") & ~F.col("outside")))
    # only starts and ends are left, so a stay that outlasts its first moment ends at the next row
    ended = F.when(F.col("leaves"), F.col("datetime")).otherwise(F.lead("datetime").over(in_time))
    return changes.withColumn("ended", ended).where("opens").select("group_id", "user_id", F.col("datetime").alias("started"), "ended", "invited")


def survival(stays: DataFrame, by: str) -> DataFrame:
    """Kaplan-Meier estimate: ``(<by>, days, at_risk, ended, staying)`` for each number of days after which a stay ended.

    ``stays`` has ``days`` and whether the stay is ``over``.  Stays are counted
    per number of days first, so the running sums see few rows.
    """
    counts = stays.groupBy(by, "days").agg(F.count(F.lit(1)).alias("stays"), F.count_if("over").alias("ended"))
    at_risk = F.sum("stays").over(Window.partitionBy(by).orderBy(F.desc("days")))
    ends = counts.withColumn("at_risk", at_risk).where("ended > 0")
    staying = F.product(1 - F.col("ended") / F.col("at_risk")).over(Window.partitionBy(by).orderBy("days"))
    return ends.select(by, "days", "at_risk", "ended", staying.alias("staying"))


def membership_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    """The share of members still in their group after so many full days, invited ones and others apart.

    A stay that goes on counts up to the latest event of the log.
    """
    log = read_staging(spark, data_dir, GROUP_LOG)
    latest = log.where("group_id IS NOT NULL AND user_id IS NOT NULL AND event IN ('add', 'leave')").agg(F.max("datetime")).first()[0]
    days = F.timestamp_diff("DAY", F.col("started"), F.coalesce("ended", F.lit(latest).cast("timestamp_ntz")))
    return survival(membership_stays(log).select("invited", days.alias("days"), F.col("ended").isNotNull().alias("over")), "invited")


# ---- comparison query (DuckDB over the typed tables) ----------------------
MEMBERSHIP_SURVIVAL_SQL = """
WITH events AS (
  SELECT DISTINCT group_id AS g, user_id AS u, datetime AS t, event FROM group_log
  WHERE event IN ('add', 'leave') AND group_id IS NOT NULL AND user_id IS NOT NULL AND datetime IS NOT NULL
),
marked AS (SELECT *, lag(event) OVER (PARTITION BY g, u ORDER BY t, event) AS before FROM events),
stays AS (
  SELECT m.g, m.u, m.t, (SELECT min(e.t) FROM events e WHERE e.g = m.g AND e.u = m.u AND e.event = 'leave' AND e.t >= m.t) AS gone,
         EXISTS (FROM group_log l WHERE l.group_id = m.g AND l.user_id = m.u AND l.datetime = m.t AND l.event = 'add' AND l.user_id_from IS NOT NULL) AS invited
  FROM marked m WHERE event = 'add' AND (before IS NULL OR before = 'leave')
),
lengths AS (
  SELECT invited, gone IS NOT NULL AS over,
         (epoch_us(coalesce(gone, (SELECT max(t) FROM events))) - epoch_us(t)) // 86400000000 AS days FROM stays
),
ends AS (
  SELECT d.invited, d.days, count(*) AS at_risk, count(*) FILTER (l.over AND l.days = d.days) AS ended
  FROM (SELECT DISTINCT invited, days FROM lengths WHERE over) d JOIN lengths l ON l.invited = d.invited AND l.days >= d.days GROUP BY ALL
)
SELECT invited, days, at_risk, ended, product(1 - ended / at_risk) OVER (PARTITION BY invited ORDER BY days) AS staying FROM ends
"""
