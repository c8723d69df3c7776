"""Approximate answers for dashboards: distinct members, length percentiles, heavy senders.

Distinct counts use HyperLogLog sketches that grow with their group and
percentiles its Greenwald-Khanna sketch (``percentile_approx``); both merge
partial sketches from every task, so no group is ever gathered in one
place.  Heavy hitters are counted exactly with a partially aggregated
count, which is cheaper than a sketch here and exact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vaultspark.sources.schemas import DIALOGS, GROUP_LOG
from vaultspark.sources.tables import read_staging

#: Base-2 logarithm of the distinct-count sketch's buckets; 14 gives a relative standard deviation of 0.8%.
DISTINCT_LOG_BUCKETS = 14
#: Accuracy of the percentile sketch: rank error at most 1 / accuracy.
PERCENTILE_ACCURACY = 10_000
#: Share of all messages that makes a sender a heavy hitter.
HEAVY_SHARE = 0.001


def approx_distinct_members(spark: SparkSession, data_dir: str, log_buckets: int = DISTINCT_LOG_BUCKETS) -> DataFrame:
    """Estimated distinct users with any logged event, per group."""
    log = read_staging(spark, data_dir, GROUP_LOG).where(F.col("group_id").isNotNull() & F.col("user_id").isNotNull())
    return log.groupBy("group_id").agg(F.hll_sketch_estimate(F.hll_sketch_agg("user_id", log_buckets)).cast("double").alias("approx_members"))


def approx_message_length_percentiles(spark: SparkSession, data_dir: str, accuracy: int = PERCENTILE_ACCURACY) -> DataFrame:
    """Approximate median, 90th and 99th percentile message length (code points) per group."""
    rows = read_staging(spark, data_dir, DIALOGS).where(F.col("message_group").isNotNull() & F.col("message").isNotNull())
    q = F.percentile_approx(F.length("message"), [0.5, 0.9, 0.99], accuracy)
    per_group = rows.groupBy(F.col("message_group").alias("group_id")).agg(q.alias("_q"))
    return per_group.select("group_id", *[F.col("_q")[i].cast("int").alias(n) for i, n in enumerate(("p50", "p90", "p99"))])


def approx_top_senders(spark: SparkSession, data_dir: str, share: float = HEAVY_SHARE) -> DataFrame:
    """Senders of at least ``share`` of all messages, with their message counts."""
    sent = read_staging(spark, data_dir, DIALOGS).where(F.col("message_from").isNotNull())
    counts = sent.groupBy("message_from").agg(F.count(F.lit(1)).alias("approx_messages"))
    total = sent.agg(F.count(F.lit(1))).first()[0]
    return counts.where(F.col("approx_messages") >= F.lit(share * total))
