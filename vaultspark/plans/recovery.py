"""Loading refused lines after all where their fault has only one reading.

A line is read from both ends: fields before and after the free text keep
their places, so commas too many belong to the text.  A carriage return at
the end of the line goes, and so do spaces around numbers, times and
booleans.  Whatever then passes the rules of its file is loaded.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vaultspark.operators.store import APPEND, LOADED, LogEntry, TableStore, written_rows
from vaultspark.operators.upkeep import loaded_batches
from vaultspark.plans.staging_jobs import _next_id, stage_delivery, with_generated_id
from vaultspark.session import new_workspace
from vaultspark.sources.delimited import first_fault, typed_fields
from vaultspark.sources.schemas import STAGING_SPECS, StagingSpec
from vaultspark.sources.tables import read_landing_lines

REASONS_SCHEMA = T.StructType(
    [T.StructField(n, t, True) for n, t in (("file_path", T.StringType()), ("line_no", T.LongType()), ("line", T.StringType()), ("column_name", T.StringType()), ("reason", T.StringType()))]
)


def repaired_fields(line: Column, spec: StagingSpec) -> Column:
    """The fields of a refused line as they were most likely meant."""
    fields, n = F.split(F.regexp_replace(line, r"\r\z", ""), ",", -1), len(spec.fields)
    if spec.free_text:
        before = spec.field_names.index(spec.free_text)
        surplus = F.size(fields) - n
        text = F.array_join(F.slice(fields, F.lit(before + 1), surplus + 1), ",")
        whole = F.concat(F.slice(fields, 1, before), F.array(text), F.slice(fields, surplus + before + 2, F.lit(n - before - 1)))
        fields = F.when(surplus > 0, whole).otherwise(fields)
    typed = F.array(*[F.lit(f.kind != "text") for f in spec.fields])
    return F.transform(fields, lambda value, i: F.when(F.get(typed, i), F.trim(value)).otherwise(value))


def recover_refused(store: TableStore, spec: StagingSpec) -> DataFrame:
    """Loads what can be repaired of the refused lines of one file type; ``(file_path, line_no, recovered, fields)`` for each.

    The recovered rows join the staging table and leave the refused lines in
    one step, so accepted, recovered and refused lines always add up to the
    delivery.
    """
    spark, reasons = store.spark, f"{spec.table}_reasons"
    judged = store.read(reasons, REASONS_SCHEMA).withColumn("fields", repaired_fields(F.col("line"), spec))
    path = new_workspace(spark, "judged_lines")
    judged.withColumn("recovered", first_fault(F.col("fields"), spec).isNull()).write.parquet(path)
    judged = spark.read.parquet(path)

    recovered = judged.where("recovered").select(*typed_fields(F.col("fields"), spec), "file_path")
    if spec.generated_id:
        recovered = with_generated_id(recovered, spec.generated_id, _next_id(store, spec))
    if not recovered.isEmpty():
        refused, lines = judged.where("NOT recovered"), f"{spec.table}_refused_lines"
        parts = {spec.table: (recovered, "parquet"), reasons: (refused.select(*REASONS_SCHEMA.fieldNames()), "parquet"), lines: (refused.select("line"), "text")}
        entries = {}
        for table, (rows, file_format) in parts.items():
            folder = store.new_folder(table, f"load-{uuid.uuid4().hex}")
            rows.write.format(file_format).save(folder)
            live = store.live_entries(table)
            before = live if table == spec.table else [LogEntry(0, table, LOADED, None, None, None, batches=loaded_batches(live))]
            entries[table] = [*before, LogEntry(0, table, APPEND, None, folder, written_rows(spark, folder, file_format))]
        store.replace_log(entries, {})
    fields = F.transform("fields", lambda value: F.when(value != "", value))
    return judged.select("file_path", "line_no", "recovered", F.when(F.col("recovered"), fields).alias("fields"))


def recover_refused_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stages a delivery and loads the refused lines that can be repaired; one row per refused line."""
    store = TableStore(spark, new_workspace(spark, "recovery"))
    stage_delivery(store, read_landing_lines(spark, data_dir))
    return reduce(DataFrame.unionByName, [recover_refused(store, spec) for spec in STAGING_SPECS])
