"""Integrity checks that return their violations as rows.

Parquet tables do not enforce NOT NULL, primary or foreign keys, so each
declared constraint is a job.  Every check is built to survive a hot key
(one value holding a large share of the rows): values are pre-aggregated
with map-side partial aggregation before anything is shuffled by value,
and no check collects a group into one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _stack(rows: Sequence[Sequence[Column]], names: Sequence[str]) -> Column:
    """An array of structs, one per output row, to explode after a one-row aggregate."""
    return F.array(*[F.struct(*[c.alias(n) for c, n in zip(r, names)]) for r in rows])


def null_counts(df: DataFrame, table: str, columns: Sequence[str], required: Sequence[str] = ()) -> DataFrame:
    """``(table_name, column_name, required, null_rows, total_rows)`` for each column, in one scan."""
    aggs = [F.count(F.lit(1)).alias("_total")] + [F.count_if(F.col(c).isNull()).alias(f"_n{i}") for i, c in enumerate(columns)]
    one = df.agg(*aggs)
    names = ["table_name", "column_name", "required", "null_rows", "total_rows"]
    rows = [
        [F.lit(table), F.lit(c), F.lit(c in required), F.col(f"_n{i}").cast("bigint"), F.col("_total").cast("bigint")]
        for i, c in enumerate(columns)
    ]
    return one.select(F.explode(_stack(rows, names)).alias("r")).select("r.*")


def length_overruns(df: DataFrame, table: str, limits: Sequence[tuple[str, int]]) -> DataFrame:
    """``(table_name, column_name, max_length, over_limit, longest)`` per limited text column, in one scan.

    Length is counted in Unicode code points, without normalization.
    """
    aggs = []
    for i, (c, limit) in enumerate(limits):
        aggs.append(F.count_if(F.length(c) > limit).alias(f"_o{i}"))
        aggs.append(F.max(F.length(c)).alias(f"_l{i}"))
    one = df.agg(*aggs)
    names = ["table_name", "column_name", "max_length", "over_limit", "longest"]
    rows = [
        [F.lit(table), F.lit(c), F.lit(limit).cast("int"), F.col(f"_o{i}").cast("bigint"), F.col(f"_l{i}").cast("int")]
        for i, (c, limit) in enumerate(limits)
    ]
    return one.select(F.explode(_stack(rows, names)).alias("r")).select("r.*")


def row_versions(df: DataFrame, key: str | None) -> DataFrame:
    """One row per distinct whole row with its repeat count ``_rows`` (NULLs compare equal)."""
    return df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_rows"))


def key_versions(df: DataFrame, key: str) -> DataFrame:
    """Per key value: ``rows`` on that key and ``versions`` = distinct whole rows among them.

    Two aggregations, each partially aggregated before its shuffle, so a key
    holding many identical rows collapses on the map side.
    """
    per_row = row_versions(df, key)
    return per_row.groupBy(key).agg(F.sum("_rows").cast("bigint").alias("rows"), F.count(F.lit(1)).cast("bigint").alias("versions"))


def repeated_keys(df: DataFrame, key: str) -> DataFrame:
    """Key values that are NULL or on more than one row, with ``rows`` and ``versions``."""
    return key_versions(df, key).where(F.col(key).isNull() | (F.col("rows") > 1))


def reference_faults(child: DataFrame, child_col: str, parent: DataFrame, parent_col: str) -> DataFrame:
    """One row: ``null_rows``, ``orphan_rows`` and ``orphan_ids`` of a reference.

    The child column is first counted per value (partial aggregation absorbs
    hot values), and only the distinct values are matched with the parent.
    """
    per_value = child.groupBy(F.col(child_col).alias("_v")).agg(F.count(F.lit(1)).alias("_n"))
    parents = parent.select(F.col(parent_col).alias("_v")).where(F.col("_v").isNotNull()).distinct().withColumn("_known", F.lit(True))
    matched = per_value.join(parents, "_v", "left")
    orphan = F.col("_v").isNotNull() & F.col("_known").isNull()
    return matched.agg(
        F.coalesce(F.sum(F.when(F.col("_v").isNull(), F.col("_n"))), F.lit(0)).cast("bigint").alias("null_rows"),
        F.coalesce(F.sum(F.when(orphan, F.col("_n"))), F.lit(0)).cast("bigint").alias("orphan_rows"),
        F.count_if(orphan).cast("bigint").alias("orphan_ids"),
    )


def dangling_rows(child: DataFrame, child_col: str, parent: DataFrame, parent_col: str) -> DataFrame:
    """One row, ``violations``: non-NULL child values absent from the parent, counted per row."""
    faults = reference_faults(child, child_col, parent, parent_col)
    return faults.select(F.col("orphan_rows").alias("violations"))


def key_faults(df: DataFrame, key: str) -> DataFrame:
    """One row, ``violations``: NULL key rows plus key values that appear on more than one row."""
    per_key = df.groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    return per_key.agg(
        (F.coalesce(F.sum(F.when(F.col(key).isNull(), F.col("_n"))), F.lit(0)) + F.count_if(F.col(key).isNotNull() & (F.col("_n") > 1)))
        .cast("bigint")
        .alias("violations")
    )


def null_faults(df: DataFrame, column: str) -> DataFrame:
    """One row, ``violations``: rows where the column is NULL."""
    return df.agg(F.count_if(F.col(column).isNull()).cast("bigint").alias("violations"))
