"""Choosing groups for an announcement, each for the writers that the earlier ones don't reach."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vaultspark.sources.schemas import DIALOGS, GROUP_LOG, GROUPS, USERS
from vaultspark.sources.tables import read_staging


def groups_of_writers(users: DataFrame, groups: DataFrame, dialogs: DataFrame, log: DataFrame) -> DataFrame:
    """``(user_id, groups)``: the groups that each known user with a message has any event in."""
    pairs = log.select("user_id", "group_id").distinct()
    known = pairs.join(users.select(F.col("id").alias("user_id")), "user_id", "left_semi").join(dialogs.select(F.col("message_from").alias("user_id")).distinct(), "user_id", "left_semi")
    known = known.join(groups.select(F.col("id").alias("group_id")), "group_id", "left_semi")
    return known.groupBy("user_id").agg(F.collect_list("group_id").alias("groups"))


def pick_groups(members: DataFrame, k: int) -> list[tuple[int, int, int, int, int]]:
    """``(pick, group_id, audience, added, reached)`` for up to ``k`` groups, greedily by the users each adds.

    A user's row holds all of their groups, so whom the picks have reached is
    seen row by row: a pick costs one count over the rest, without a join.
    Only the leading group of each count comes back.
    """
    members = members.checkpoint()
    audiences = members.select(F.explode("groups").alias("group_id")).groupBy("group_id").agg(F.count(F.lit(1)).alias("audience")).checkpoint()
    picks, rest, reached = [], members, 0
    while len(picks) < k:
        added = rest.select(F.explode("groups").alias("group_id")).groupBy("group_id").agg(F.count(F.lit(1)).alias("added"))
        best = added.orderBy(F.desc("added"), "group_id").first()
        if best is None:
            break
        reached += best.added
        audience = audiences.where(F.col("group_id") == best.group_id).first().audience
        picks.append((len(picks) + 1, best.group_id, audience, best.added, reached))
        rest = members.where(~F.arrays_overlap("groups", F.array(*[F.lit(p[1]).cast("bigint") for p in picks])))
    return picks


def campaign_groups(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` groups that together reach the most writers when picked one by one."""
    members = groups_of_writers(*(read_staging(spark, data_dir, spec) for spec in (USERS, GROUPS, DIALOGS, GROUP_LOG)))
    return spark.createDataFrame(pick_groups(members, k), "pick int, group_id bigint, audience bigint, added bigint, reached bigint")
