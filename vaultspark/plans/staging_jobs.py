"""Staging jobs: type the delivered lines, set refused lines aside, report on a delivery.

A delivery arrives as numbered text lines (``file_path, line_no, line``).
Each file is routed by the start of its base name to one of the four
schemas and typed by position (``vaultspark.sources.delimited``).  A load

* appends the accepted rows to the staging table,
* writes the refused lines verbatim as text, and one reason row per
  refused line (file, line number, column, reason),
* returns the accepted row count, read from the written files' footers.

The four file types load independently (concurrently, as separate Spark
jobs), so one failing file type does not stop the others.  A load repeated
under the same batch key skips the parts that are already stored.
"""

from __future__ import annotations

import logging
import uuid
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vaultspark.operators.store import TableStore
from vaultspark.session import new_workspace
from vaultspark.sources.delimited import UNKNOWN_FILE, accepted_rows, classify_delivery, classify_lines, file_kind, lines_of_kind, refused_rows
from vaultspark.sources.landing import preview
from vaultspark.sources.schemas import DIALOGS, GROUP_LOG, GROUPS, STAGING_SPECS, USERS, StagingSpec, spec_for_table
from vaultspark.sources.tables import read_landing_lines, read_staging

_LOG = logging.getLogger(__name__)

#: Staged rows and reasons both carry the file they came from; staging tables are read without it.
FILE_SCHEMA = T.StructType([T.StructField("file_path", T.StringType(), True)])


@dataclass(frozen=True)
class StageResult:
    table: str
    accepted: int
    refused: int
    error: str | None = None
    failed_files: tuple[str, ...] = ()


def with_generated_id(rows: DataFrame, id_col: str, first_id: int) -> DataFrame:
    """Prefixes a unique, non-NULL id: ``first_id`` plus Spark's per-partition increasing id.

    Ids may have gaps; they never repeat, and with ``first_id`` above the
    stored maximum they never meet an earlier load's ids.
    """
    return rows.select((F.monotonically_increasing_id() + F.lit(first_id)).cast("bigint").alias(id_col), *rows.columns)


def _next_id(store: TableStore, spec: StagingSpec) -> int:
    top = store.read(spec.table, spec.table_schema).agg(F.max(spec.generated_id)).first()[0]
    return 0 if top is None else int(top) + 1


def stage_file_kind(store: TableStore, lines: DataFrame, spec: StagingSpec, batch_key: str | None = None) -> StageResult:
    """Types the lines of one file type into its staging table; sets refused lines aside."""
    classified = classify_lines(lines_of_kind(lines, spec), spec).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        refused = refused_rows(classified)
        n_refused = store.append_once(f"{spec.table}_reasons", refused, batch_key)
        if n_refused:
            store.append_once(f"{spec.table}_refused_lines", refused.select("line"), batch_key, "text")
        accepted = accepted_rows(classified, spec, "file_path")
        if spec.generated_id:
            accepted = with_generated_id(accepted, spec.generated_id, _next_id(store, spec))
        return StageResult(spec.table, store.append_once(spec.table, accepted, batch_key), n_refused)
    finally:
        classified.unpersist()


def stage_delivery(
    store: TableStore, lines: DataFrame, specs: tuple[StagingSpec, ...] = STAGING_SPECS, batch_key: str | None = None
) -> list[StageResult]:
    """Loads every file of a delivery independently, the file types concurrently.

    Files of one type are loaded together; if that fails, one by one, so a
    file that can't be loaded keeps no other one out.  Repeating a load with
    the same batch key loads the files that are missing.
    """

    def run(spec: StagingSpec) -> StageResult:
        key = batch_key or f"once-{uuid.uuid4().hex}"
        by_file = f"{key}|"
        if not any((e.batch_key or "").startswith(by_file) for e in store.live_entries(spec.table)):
            try:
                return stage_file_kind(store, lines, spec, key)
            except Exception as exc:
                _LOG.warning("%s: the files are loaded one by one after %s", spec.table, exc)
            for table in (spec.table, f"{spec.table}_reasons", f"{spec.table}_refused_lines"):
                store.withdraw(table, key)
        done, errors = [], {}
        for file in [r.file_path for r in lines_of_kind(lines, spec).select("file_path").distinct().collect()]:
            try:
                done.append(stage_file_kind(store, lines.where(F.col("file_path") == file), spec, f"{by_file}{file}"))
            except Exception as exc:  # one file failing must not stop the others
                errors[file] = f"{file}: {type(exc).__name__}: {exc}"
        return StageResult(spec.table, sum(r.accepted for r in done), sum(r.refused for r in done), "; ".join(errors.values()) or None, tuple(errors))

    with ThreadPoolExecutor(max_workers=len(specs)) as pool:
        return list(pool.map(run, specs))


# ---- jobs -----------------------------------------------------------------
def _stage_one(spark: SparkSession, data_dir: str, spec: StagingSpec) -> DataFrame:
    store = TableStore(spark, new_workspace(spark, f"stage_{spec.table}"))
    stage_file_kind(store, read_landing_lines(spark, data_dir), spec)
    return store.read(spec.table, spec.table_schema)


def source_preview(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The first ``n`` lines of every delivered file, verbatim."""
    return preview(read_landing_lines(spark, data_dir), n)


def stage_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Types the delivered users file into staging; returns the accepted rows."""
    return _stage_one(spark, data_dir, USERS)


def stage_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Types the delivered groups file into staging; returns the accepted rows."""
    return _stage_one(spark, data_dir, GROUPS)


def stage_dialogs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Types the delivered dialogs file into staging; returns the accepted rows."""
    return _stage_one(spark, data_dir, DIALOGS)


def stage_group_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Types the delivered event log into staging with a generated unique id per accepted row."""
    return _stage_one(spark, data_dir, GROUP_LOG)


def stage_landing_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loads a whole delivery; one row per file with its accepted and refused line counts."""
    store = TableStore(spark, new_workspace(spark, "stage_landing_batch"))
    lines = read_landing_lines(spark, data_dir)
    return stored_per_file(store, lines, stage_delivery(store, lines))


def stored_per_file(store: TableStore, lines: DataFrame, results: list[StageResult]) -> DataFrame:
    """``(file_path, accepted, refused)`` of a delivery just loaded, counted from what was stored.

    Files whose load failed have NULL counts and the error is logged.  Files
    that no staging table expects count as refused throughout.
    """
    name, failed, unknown = file_kind(F.col("file_path")), F.lit(False), F.lit(True)
    for spec, result in ((spec_for_table(r.table), r) for r in results):
        unknown = unknown & ~name.startswith(spec.file_prefix)
        if result.error:
            _LOG.error("%s was not loaded: %s", result.table, result.error)
            failed = failed | F.col("file_path").isin(*result.failed_files)
    stored = [
        store.read(f"{r.table}{suffix}", FILE_SCHEMA).select("file_path", F.lit(accepted).alias("_accepted"), F.lit(1 - accepted).alias("_refused"))
        for r in results
        for suffix, accepted in (("", 1), ("_reasons", 0))
    ]
    counts = reduce(DataFrame.unionByName, stored).groupBy("file_path").agg(F.sum("_accepted").alias("_accepted"), F.sum("_refused").alias("_refused"))
    files = lines.groupBy("file_path").agg(F.count(F.lit(1)).alias("_lines")).join(counts, "file_path", "left")
    n_refused = F.when(unknown, F.col("_lines")).otherwise(F.coalesce("_refused", F.lit(0)))
    return files.select(
        "file_path",
        F.when(~failed, F.coalesce("_accepted", F.lit(0))).cast("bigint").alias("accepted"),
        F.when(~failed, n_refused).cast("bigint").alias("refused"),
    )


def csv_reject_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every refused delivered line with its first fault, the column at fault and the reason."""
    return classify_delivery(read_landing_lines(spark, data_dir), STAGING_SPECS).where(F.col("reason").isNotNull())


def csv_reject_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refused lines per file and reason, with their share of the file's lines."""
    classified = classify_delivery(read_landing_lines(spark, data_dir), STAGING_SPECS)
    counts = classified.groupBy("file_path", "reason").agg(F.count(F.lit(1)).alias("lines"))
    share = F.col("lines") / F.sum("lines").over(Window.partitionBy("file_path"))
    return counts.withColumn("share", share.cast("double")).where(F.col("reason").isNotNull())


# ---- comparison queries (DuckDB over landing_lines) -----------------------
_SQL_TIME = r"[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](\.[0-9]{1,6})?"


def _sql_fault(i: int, field) -> str:
    f = f"p[{i + 1}]"
    if field.kind == "bigint":
        ok = f"regexp_full_match({f}, '-?[0-9]+') AND TRY_CAST({f} AS BIGINT) IS NOT NULL"
    elif field.kind == "timestamp":
        ok = f"regexp_full_match({f}, '{_SQL_TIME}') AND TRY_CAST({f} AS TIMESTAMP) IS NOT NULL"
    elif field.kind == "boolean":
        ok = f"regexp_full_match(lower({f}), 'true|false|t|f|1|0')"
    else:
        ok = "true"
    branches = [f"WHEN {f} <> '' AND NOT ({ok}) THEN 'bad_type'"]
    if field.required:
        branches.append(f"WHEN {f} = '' THEN 'null_required'")
    if field.max_length is not None:
        branches.append(f"WHEN length({f}) > {field.max_length} THEN 'too_long'")
    return "CASE " + " ".join(branches) + " END"


def _sql_value(i: int, field) -> str:
    f = f"NULLIF(p[{i + 1}], '')"
    if field.kind == "bigint":
        return f"TRY_CAST({f} AS BIGINT) AS {field.name}"
    if field.kind == "timestamp":
        return f"TRY_CAST({f} AS TIMESTAMP) AS {field.name}"
    if field.kind == "boolean":
        return f"lower({f}) IN ('true', 't', '1') AS {field.name}"
    return f"{f} AS {field.name}"


def classified_lines_sql(spec: StagingSpec) -> str:
    """DuckDB: the lines of one file type with their typed fields, reason and column at fault."""
    n = len(spec.fields)
    faults = [_sql_fault(i, f) for i, f in enumerate(spec.fields)]
    column = "CASE " + " ".join(f"WHEN ({x}) IS NOT NULL THEN '{f.name}'" for x, f in zip(faults, spec.fields)) + " END"
    values = ", ".join(_sql_value(i, f) for i, f in enumerate(spec.fields))
    return f"""
SELECT file_path, line_no, line, {values},
       CASE WHEN len(p) <> {n} THEN 'field_count' ELSE coalesce({", ".join(faults)}) END AS reason,
       CASE WHEN len(p) <> {n} THEN NULL ELSE {column} END AS column_name
FROM (SELECT *, string_split(line, ',') AS p FROM landing_lines
      WHERE starts_with(regexp_extract(file_path, '[^/]*$'), '{spec.file_prefix}'))
"""


_SQL_KNOWN_FILE = " OR ".join(f"starts_with(regexp_extract(file_path, '[^/]*$'), '{s.file_prefix}')" for s in STAGING_SPECS)

CLASSIFIED_DELIVERY_SQL = " UNION ALL ".join(
    [
        *(f"SELECT file_path, line_no, line, column_name, reason FROM ({classified_lines_sql(s)})" for s in STAGING_SPECS),
        f"SELECT file_path, line_no, line, NULL, '{UNKNOWN_FILE}' FROM landing_lines WHERE NOT ({_SQL_KNOWN_FILE})",
    ]
)

STAGE_USERS_SQL = f"SELECT {', '.join(USERS.field_names)} FROM ({classified_lines_sql(USERS)}) WHERE reason IS NULL"
STAGE_GROUPS_SQL = f"SELECT {', '.join(GROUPS.field_names)} FROM ({classified_lines_sql(GROUPS)}) WHERE reason IS NULL"
STAGE_DIALOGS_SQL = f"SELECT {', '.join(DIALOGS.field_names)} FROM ({classified_lines_sql(DIALOGS)}) WHERE reason IS NULL"

CSV_REJECT_REASONS_SQL = f"SELECT * FROM ({CLASSIFIED_DELIVERY_SQL}) WHERE reason IS NOT NULL"

CSV_REJECT_SUMMARY_SQL = f"""
WITH c AS ({CLASSIFIED_DELIVERY_SQL}),
totals AS (SELECT file_path, count(*) AS n FROM c GROUP BY file_path)
SELECT file_path, reason, count(*) AS lines, (count(*) / any_value(n))::DOUBLE AS share
FROM c JOIN totals USING (file_path) WHERE reason IS NOT NULL GROUP BY file_path, reason
"""

STAGE_LANDING_BATCH_SQL = f"""
SELECT file_path, count(*) FILTER (WHERE reason IS NULL) AS accepted, count(*) FILTER (WHERE reason IS NOT NULL) AS refused
FROM ({CLASSIFIED_DELIVERY_SQL}) GROUP BY file_path
"""

SOURCE_PREVIEW_SQL = "SELECT file_path, line_no, line FROM landing_lines WHERE line_no <= 10"


# ---- a delivery against the stored tables ---------------------------------
#: Entity kind and stored table of each keyed delivered file type.
_ENTITIES = (("user", USERS), ("group", GROUPS), ("message", DIALOGS))


def _accepted(lines: DataFrame, spec: StagingSpec) -> DataFrame:
    return accepted_rows(classify_lines(lines_of_kind(lines, spec), spec), spec)


def new_keys_in_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per entity and id of a delivery's accepted lines: is it new to the stored tables, and on how many lines."""
    lines = read_landing_lines(spark, data_dir)
    frames = []
    for entity, spec in _ENTITIES:
        per_id = _accepted(lines, spec).groupBy(F.col(spec.key).alias("id")).agg(F.count(F.lit(1)).alias("lines"))
        stored = read_staging(spark, data_dir, spec).select(F.col(spec.key).alias("id")).distinct().withColumn("_stored", F.lit(True))
        frames.append(
            per_id.join(stored, "id", "left").select(
                F.lit(entity).alias("entity"), "id", F.col("_stored").isNull().alias("is_new"), "lines"
            )
        )
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


#: Stored references that a delivery of new users or groups can resolve.
LATE_REFERENCES = (
    ("dialogs", "message_from", USERS),
    ("dialogs", "message_to", USERS),
    ("dialogs", "message_group", GROUPS),
    ("chat_groups", "admin_id", USERS),
    ("group_log", "user_id", USERS),
    ("group_log", "user_id_from", USERS),
    ("group_log", "group_id", GROUPS),
)


def late_parent_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per reference: stored rows pointing at unknown ids, how many a delivery resolves, and ids still missing."""
    lines = read_landing_lines(spark, data_dir)
    frames = []
    for child, column, parent in LATE_REFERENCES:
        per_value = (
            read_staging(spark, data_dir, spec_for_table(child))
            .where(F.col(column).isNotNull())
            .groupBy(F.col(column).alias("_v"))
            .agg(F.count(F.lit(1)).alias("_n"))
        )
        stored = read_staging(spark, data_dir, parent).select(F.col(parent.key).alias("_v"))
        delivered = _accepted(lines, parent).select(F.col(parent.key).alias("_v")).distinct().withColumn("_new", F.lit(True))
        flagged = per_value.join(stored, "_v", "left_anti").join(delivered, "_v", "left")
        summary = flagged.agg(
            F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("dangling_rows"),
            F.coalesce(F.sum(F.when(F.col("_new"), F.col("_n"))), F.lit(0)).cast("bigint").alias("resolved_rows"),
            F.count_if(F.col("_new").isNull()).cast("bigint").alias("still_missing_ids"),
        )
        frames.append(summary.select(F.lit(f"{child}.{column}").alias("reference"), "dangling_rows", "resolved_rows", "still_missing_ids"))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


NEW_KEYS_IN_BATCH_SQL = " UNION ALL ".join(
    f"""SELECT '{entity}' AS entity, a.{spec.key} AS id, a.{spec.key} NOT IN (SELECT {spec.key} FROM {spec.table}) AS is_new, count(*) AS lines
FROM ({classified_lines_sql(spec)}) a WHERE a.reason IS NULL GROUP BY a.{spec.key}"""
    for entity, spec in _ENTITIES
)

LATE_PARENT_RESOLUTION_SQL = " UNION ALL ".join(
    f"""SELECT '{child}.{column}' AS reference,
       count(*) AS dangling_rows,
       count(*) FILTER (WHERE c.{column} IN (SELECT {parent.key} FROM ({classified_lines_sql(parent)}) WHERE reason IS NULL)) AS resolved_rows,
       count(DISTINCT c.{column}) FILTER (WHERE c.{column} NOT IN (SELECT {parent.key} FROM ({classified_lines_sql(parent)}) WHERE reason IS NULL))
         AS still_missing_ids
FROM {child} c WHERE c.{column} IS NOT NULL AND c.{column} NOT IN (SELECT {parent.key} FROM {parent.table})"""
    for child, column, parent in LATE_REFERENCES
)
