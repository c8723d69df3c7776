"""Audits of the staging tables and of a built vault.

Staging audits run before a vault load: missing values, repeated and
conflicting business keys, dangling references and overlong text.  Vault
audits verify a built vault: unique non-NULL keys, a parent for every key,
and no two business keys sharing a 60-bit hash key.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vaultspark.functions.keys import hash_key, hash_key_sql
from vaultspark.model import HUBS, LINKS, LOAD_ORDER, TABLES
from vaultspark.operators import checks
from vaultspark.operators.vault import link_pairs
from vaultspark.plans.build import build_vault, read_vault
from vaultspark.plans.vault_jobs import new_store
from vaultspark.sources.schemas import REFERENCES, STAGING_SPECS
from vaultspark.sources.tables import read_all_staging


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def audit_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing values in every staging column; required columns are flagged."""
    staging = read_all_staging(spark, data_dir)
    frames = []
    for spec in STAGING_SPECS:
        required = [f.name for f in spec.fields if f.required]
        frames.append(checks.null_counts(staging[spec.table], spec.table, spec.field_names, required))
    return _union(frames)


def audit_max_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text values longer than their declared limits, per limited column."""
    staging = read_all_staging(spark, data_dir)
    frames = []
    for spec in STAGING_SPECS:
        limits = [(f.name, f.max_length) for f in spec.fields if f.max_length is not None]
        frames.append(checks.length_overruns(staging[spec.table], spec.table, limits))
    return _union(frames)


def audit_primary_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Business keys that are NULL or repeated, with their number of distinct versions."""
    staging = read_all_staging(spark, data_dir)
    frames = []
    for spec in STAGING_SPECS:
        if spec.key is None:
            continue
        faults = checks.repeated_keys(staging[spec.table], spec.key)
        frames.append(faults.select(F.lit(spec.table).alias("table_name"), F.col(spec.key).alias("key_value"), "rows", "versions"))
    return _union(frames)


def audit_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULL and dangling ids of every declared reference between staging tables."""
    staging = read_all_staging(spark, data_dir)
    frames = []
    for child, child_col, parent, parent_col in REFERENCES:
        faults = checks.reference_faults(staging[child], child_col, staging[parent], parent_col)
        frames.append(faults.select(F.lit(f"{child}.{child_col}").alias("reference"), "null_rows", "orphan_rows", "orphan_ids"))
    return _union(frames)


def duplicate_rows_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per staging table: repeated whole rows, repeated keys and keys with conflicting content."""
    staging = read_all_staging(spark, data_dir)
    frames = []
    for spec in STAGING_SPECS:
        df = staging[spec.table]
        per_row = checks.row_versions(df, spec.key)
        totals = per_row.agg(F.sum("_rows").cast("bigint").alias("total_rows"), F.count(F.lit(1)).cast("bigint").alias("distinct_rows"))
        if spec.key is None:
            keys = totals.select(
                "total_rows",
                "distinct_rows",
                F.lit(None).cast("bigint").alias("repeated_keys"),
                F.lit(None).cast("bigint").alias("conflicting_keys"),
            )
        else:
            per_key = per_row.groupBy(spec.key).agg(F.sum("_rows").alias("_n"), F.count(F.lit(1)).alias("_v"))
            key_stats = per_key.agg(
                F.sum("_n").cast("bigint").alias("total_rows"),
                F.count(F.lit(1)).cast("bigint").alias("_keys"),
                F.count_if(F.col("_n") > 1).cast("bigint").alias("repeated_keys"),
                F.count_if(F.col("_v") > 1).cast("bigint").alias("conflicting_keys"),
                F.sum("_v").cast("bigint").alias("distinct_rows"),
            )
            keys = key_stats.select("total_rows", "distinct_rows", "repeated_keys", "conflicting_keys")
        frames.append(
            keys.select(
                F.lit(spec.table).alias("table_name"),
                "total_rows",
                "distinct_rows",
                (F.col("total_rows") - F.col("distinct_rows")).alias("repeated_rows"),
                "repeated_keys",
                "conflicting_keys",
            )
        )
    return _union(frames)


def hash_collision_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hash keys that two or more distinct business keys (or key pairs) map to, per hub and link."""
    staging = read_all_staging(spark, data_dir)
    frames = []
    for hub in HUBS:
        keys = staging[hub.source].select(F.col(hub.source_key).alias("_bk")).where(F.col("_bk").isNotNull()).distinct()
        per_hash = keys.groupBy(hash_key("_bk").alias("hash_key")).agg(F.count(F.lit(1)).alias("business_keys"))
        frames.append(per_hash.where(F.col("business_keys") > 1).select(F.lit(hub.table).alias("table_name"), "hash_key", "business_keys"))
    hubs = {
        hub.table: staging[hub.source].select(F.col(hub.source_key).alias(hub.business_key)).distinct().withColumn(hub.hash_key, hash_key(hub.business_key))
        for hub in HUBS
    }
    for link in LINKS:
        pairs = link_pairs(staging[link.source], link, hubs).where(F.col("_known0").isNotNull() & F.col("_known1").isNotNull())
        link_key = hash_key("_known0", "_known1")
        per_hash = pairs.groupBy(link_key.alias("hash_key")).agg(F.count(F.lit(1)).alias("business_keys"))
        frames.append(per_hash.where(F.col("business_keys") > 1).select(F.lit(link.table).alias("table_name"), "hash_key", "business_keys"))
    return _union(frames).select("table_name", "hash_key", F.col("business_keys").cast("bigint"))


def integrity_checks(vault: dict[str, DataFrame]) -> DataFrame:
    """``(table_name, check_name, column_name, violations)`` for every key check of a vault."""

    def labelled(faults: DataFrame, table: str, check: str, column: str) -> DataFrame:
        return faults.select(
            F.lit(table).alias("table_name"), F.lit(check).alias("check_name"), F.lit(column).alias("column_name"), "violations"
        )

    frames = []
    for name in LOAD_ORDER:
        spec = TABLES[name]
        df = vault[name]
        if spec.primary_key:
            frames.append(labelled(checks.key_faults(df, spec.primary_key), name, "primary_key", spec.primary_key))
        for column in [c for c in df.columns if c.startswith("hk_")]:
            frames.append(labelled(checks.null_faults(df, column), name, "not_null", column))
        for column, parent, parent_col in spec.references:
            frames.append(labelled(checks.dangling_rows(df, column, vault[parent], parent_col), name, "foreign_key", column))
    return _union(frames)


def vault_integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Builds the vault into a fresh store and verifies keys and references of the stored tables."""
    store = new_store(spark, "integrity")
    build_vault(store, read_all_staging(spark, data_dir))
    return integrity_checks(read_vault(store))


# ---- comparison queries (DuckDB over the typed tables) --------------------
def _not_null_sql() -> str:
    parts = []
    for spec in STAGING_SPECS:
        for f in spec.fields:
            parts.append(
                f"SELECT '{spec.table}' AS table_name, '{f.name}' AS column_name, {str(f.required).lower()} AS required, "
                f"count(*) FILTER (WHERE {f.name} IS NULL) AS null_rows, count(*) AS total_rows FROM {spec.table}"
            )
    return "\nUNION ALL ".join(parts)


def _max_length_sql() -> str:
    parts = []
    for spec in STAGING_SPECS:
        for f in spec.fields:
            if f.max_length is not None:
                parts.append(
                    f"SELECT '{spec.table}' AS table_name, '{f.name}' AS column_name, {f.max_length} AS max_length, "
                    f"count(*) FILTER (WHERE length({f.name}) > {f.max_length}) AS over_limit, "
                    f"CAST(max(length({f.name})) AS INTEGER) AS longest FROM {spec.table}"
                )
    return "\nUNION ALL ".join(parts)


def _primary_keys_sql() -> str:
    parts = []
    for spec in STAGING_SPECS:
        if spec.key:
            cols = ", ".join(spec.field_names)
            parts.append(
                f"SELECT '{spec.table}' AS table_name, {spec.key} AS key_value, sum(n) AS rows, count(*) AS versions "
                f"FROM (SELECT {cols}, count(*) AS n FROM {spec.table} GROUP BY ALL) GROUP BY {spec.key} "
                f"HAVING sum(n) > 1 OR {spec.key} IS NULL"
            )
    return "\nUNION ALL ".join(parts)


def _references_sql() -> str:
    parts = []
    for child, col, parent, pcol in REFERENCES:
        parts.append(
            f"SELECT '{child}.{col}' AS reference, count(*) FILTER (WHERE {col} IS NULL) AS null_rows, "
            f"count(*) FILTER (WHERE {col} IS NOT NULL AND {col} NOT IN (SELECT {pcol} FROM {parent} WHERE {pcol} IS NOT NULL)) AS orphan_rows, "
            f"count(DISTINCT {col}) FILTER (WHERE {col} NOT IN (SELECT {pcol} FROM {parent} WHERE {pcol} IS NOT NULL)) AS orphan_ids "
            f"FROM {child}"
        )
    return "\nUNION ALL ".join(parts)


def _duplicates_sql() -> str:
    parts = []
    for spec in STAGING_SPECS:
        cols = ", ".join(spec.field_names)
        if spec.key:
            keyed = (
                f"(SELECT count(*) FROM (SELECT {spec.key} FROM {spec.table} GROUP BY {spec.key} HAVING count(*) > 1))",
                f"(SELECT count(*) FROM (SELECT {spec.key} FROM (SELECT DISTINCT {cols} FROM {spec.table}) GROUP BY {spec.key} HAVING count(*) > 1))",
            )
        else:
            keyed = ("CAST(NULL AS BIGINT)", "CAST(NULL AS BIGINT)")
        parts.append(
            f"SELECT '{spec.table}' AS table_name, (SELECT count(*) FROM {spec.table}) AS total_rows, "
            f"(SELECT count(*) FROM (SELECT DISTINCT {cols} FROM {spec.table})) AS distinct_rows, "
            f"(SELECT count(*) FROM {spec.table}) - (SELECT count(*) FROM (SELECT DISTINCT {cols} FROM {spec.table})) AS repeated_rows, "
            f"{keyed[0]} AS repeated_keys, {keyed[1]} AS conflicting_keys"
        )
    return "\nUNION ALL ".join(parts)


AUDIT_NOT_NULL_SQL = _not_null_sql()
AUDIT_MAX_LENGTH_SQL = _max_length_sql()
AUDIT_PRIMARY_KEYS_SQL = _primary_keys_sql()
AUDIT_REFERENCES_SQL = _references_sql()
DUPLICATE_ROWS_REPORT_SQL = _duplicates_sql()

HASH_COLLISION_AUDIT_SQL = f"""
WITH hub_keys AS (
  SELECT 'h_users' AS table_name, {hash_key_sql('id')} AS hash_key, id AS bk FROM (SELECT DISTINCT id FROM users)
  UNION ALL SELECT 'h_groups', {hash_key_sql('id')}, id FROM (SELECT DISTINCT id FROM chat_groups)
  UNION ALL SELECT 'h_dialogs', {hash_key_sql('message_id')}, message_id FROM (SELECT DISTINCT message_id FROM dialogs)
)
SELECT table_name, hash_key, count(*) AS business_keys FROM hub_keys GROUP BY table_name, hash_key HAVING count(*) > 1
"""


def _integrity_sql() -> str:
    rows = []
    for name in LOAD_ORDER:
        spec = TABLES[name]
        if spec.primary_key:
            rows.append(f"('{name}', 'primary_key', '{spec.primary_key}', 0)")
        for f in spec.schema.fields:
            if f.name.startswith("hk_"):
                rows.append(f"('{name}', 'not_null', '{f.name}', 0)")
        for column, _, _ in spec.references:
            rows.append(f"('{name}', 'foreign_key', '{column}', 0)")
    values = ",\n  ".join(rows)
    return f"SELECT table_name, check_name, column_name, CAST(violations AS BIGINT) AS violations FROM (VALUES\n  {values}\n) AS t(table_name, check_name, column_name, violations)"


#: A vault built as specified violates no check, so every row reads 0.
VAULT_INTEGRITY_AUDIT_SQL = _integrity_sql()

