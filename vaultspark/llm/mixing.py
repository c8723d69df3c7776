"""Mixing the documents of several sources to target weights by Pareto order sampling.

A source's target may be above its size, so documents can be taken more
than once.  Every document first gets the whole copies it is due.  What is
left of each target is drawn without replacement: documents are ranked by
random odds divided by their inclusion odds, and taken in that order until
the source's words are reached.  The random number is a hash of the
document, so runs agree.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Words are runs of anything but ASCII blanks.
WORD = r"[^\x20\x09-\x0D]+"
#: Steps of the rank at which words are summed to find where each source's sample ends.
RANK_STEPS = 4096
#: Bytes up to which a table of one row per source goes to the documents; beyond that, both are shuffled by source.
MOST_SENT = 16 << 20


def n_words(text: Column) -> Column:
    """Number of words of a text; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("bigint")


def _sent_if_small(by_source: DataFrame) -> DataFrame:
    """A stored table of one row per source, marked to be sent to every task if its size allows."""
    size = by_source.agg(F.sum(F.coalesce(F.octet_length("source"), F.lit(0)) + 100).alias("bytes")).first().bytes
    return F.broadcast(by_source) if (size or 0) <= MOST_SENT else by_source


def source_targets(sizes: DataFrame, weights: tuple[int, ...], total_share: float, most_copies: int) -> DataFrame:
    """``(source, source_size, target)`` from ``(source, source_size)``.

    Sources in code-point order, null last, weigh ``weights``, repeating.
    They share ``total_share`` of all words by weight; a target stops at
    ``most_copies`` times its source's size and the excess is shared again.
    In the order in which sources reach that stop, one pass of running sums
    finds the level at which sharing ends.
    """
    everything = Window.partitionBy(F.lit(0))
    place = F.row_number().over(everything.orderBy(F.col("source").asc_nulls_last())) - 1
    weighed = sizes.select("source", "source_size", F.element_at(F.array(*map(F.lit, weights)), (place % len(weights) + 1).cast("int")).alias("weight"))
    order = everything.orderBy(F.col("source_size") / F.col("weight"), F.col("source").asc_nulls_last())
    stopped = F.coalesce(F.sum("source_size").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)) * most_copies
    sharing = F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
    levels = weighed.withColumn("turn", F.row_number().over(order)).withColumn("level", (F.sum("source_size").over(everything) * total_share - stopped) / sharing)
    full = F.col("source_size") * most_copies <= F.col("level") * F.col("weight")
    # the first source in order that is not full sets the level, also for those that tie with it
    level = F.min(F.when(~full, F.struct("turn", "level"))).over(everything)["level"]
    return levels.withColumn("_full", full).withColumn("_level", level).select(
        "source", "source_size", F.when(F.col("_full"), F.col("source_size") * F.lit(float(most_copies))).otherwise(F.col("_level") * F.col("weight")).alias("target")
    )


def mix_sources(
    docs: DataFrame,
    weights: tuple[int, ...],
    total_share: float,
    most_copies: int = 2,
    preference: Column | None = None,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
    seed: int = 0,
) -> DataFrame:
    """One row per document: ``doc`` (its row), ``size``, ``source_size``, ``target``, ``copies`` and ``taken`` words.

    ``preference`` (above 0, by default 1 for all) raises or lowers a
    document's chance against others of its source; none gets more than
    ``most_copies`` copies.  Documents without words are never needed for a
    target and get no copy, but their sources take their place among the
    weights.  Null sources form one source.  Rows alike in id
    and text are drawn together.
    """
    preference = F.lit(1.0) if preference is None else preference.cast("double")
    chance = (F.pmod(F.xxhash64(F.lit(seed), F.col(id_column), F.col(text_column)), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    rows = docs.select(
        F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"),
        F.col(source_column).alias("source"), n_words(F.col(text_column)).alias("size"), preference.alias("preference"), chance.alias("chance"),
    )
    every = rows.drop("doc").checkpoint()
    sizes = every.where("size > 0")
    targets = source_targets(every.groupBy("source").agg(F.sum("size").alias("source_size")), weights, total_share, most_copies)
    even = sizes.groupBy("source").agg((F.sum(F.col("size") * F.col("preference")) / F.sum("size")).alias("usual"))
    plan = _sent_if_small(targets.alias("t").join(even.alias("e"), F.col("t.source").eqNullSafe(F.col("e.source"))).select("t.*", "usual").checkpoint())

    def ranked(df: DataFrame, plan: DataFrame) -> DataFrame:
        df = df.alias("d").join(plan.alias("p"), F.col("d.source").eqNullSafe(F.col("p.source")), "left").select("d.*", *[f"p.{c}" for c in plan.columns if c != "source"])
        due = F.least(F.lit(float(most_copies)), F.col("target") / F.col("source_size") * F.col("preference") / F.col("usual"))
        df = df.withColumn("whole", F.when(F.col("size") > 0, F.floor(due + 1e-12)).otherwise(0)).withColumn("odds", F.greatest(F.lit(0.0), due - F.col("whole")))
        rank = F.col("chance") / (1 - F.col("chance")) * (1 - F.col("odds")) / F.col("odds")
        # a document that already has every copy allowed, or is due no part of one, comes last
        return df.withColumn("rank", F.when((F.col("whole") < most_copies) & (F.col("odds") > 1e-9), rank / (1 + rank)).otherwise(1.0))

    drawn = ranked(sizes, plan)
    by_source = Window.partitionBy("source")
    step = F.floor(F.col("rank") * RANK_STEPS)
    left = F.first("target").alias("target"), F.sum(F.col("whole") * F.col("size")).alias("sure")
    need = drawn.groupBy("source").agg(*left).select("source", (F.col("target") - F.col("sure")).alias("need"))
    steps = drawn.where("rank < 1").groupBy("source", step.alias("step")).agg(F.sum("size").alias("words"))
    steps = steps.withColumn("upto", F.sum("words").over(by_source.orderBy("step")))
    ends = steps.alias("s").join(need.alias("n"), F.col("s.source").eqNullSafe(F.col("n.source"))).where("upto > need")
    ends = ends.groupBy("s.source").agg(F.min(F.struct("step", (F.col("need") - F.col("upto") + F.col("words")).alias("need"))).alias("end"))
    ends = ends.select("source", "end.step", "end.need")
    last = drawn.alias("d").join(ends.alias("e"), F.col("d.source").eqNullSafe(F.col("e.source")) & (F.floor(F.col("d.rank") * RANK_STEPS) == F.col("e.step")) & (F.col("d.rank") < 1))
    last = last.select("d.source", "rank", "size", "need").withColumn("before", F.sum("size").over(by_source.orderBy("rank").rangeBetween(Window.unboundedPreceding, Window.currentRow)) - F.col("size") / 2)
    cut = last.where("before <= need").groupBy("source").agg(F.max("rank").alias("cut"))
    plan = plan.alias("p").join(ends.alias("e"), F.col("p.source").eqNullSafe(F.col("e.source")), "left").join(cut.alias("c"), F.col("p.source").eqNullSafe(F.col("c.source")), "left")
    upto = F.coalesce(F.col("c.cut"), F.col("e.step") / RANK_STEPS - 1e-15, F.lit(1 - 1e-15))
    plan = _sent_if_small(plan.select("p.*", upto.alias("upto")).checkpoint())
    copies = (F.col("whole") + (F.col("rank") <= F.col("upto")).cast("int")).cast("int")
    sized = ranked(rows, plan).withColumn("copies", F.when(F.col("size") > 0, copies).otherwise(0))
    return sized.select(
        "doc", "size", F.coalesce("source_size", F.lit(0)).alias("source_size"), F.coalesce("target", F.lit(0.0)).alias("target"), "copies", (F.col("copies") * F.col("size")).alias("taken")
    )
