"""Typing comma-delimited lines by position, with a reason for every refused line.

The rules follow the delivered files: a line is split at every comma (no
quoting convention), it must have exactly as many fields as the schema, an
empty field is NULL, and every non-empty field must parse as its declared
type.  Columns are tested in schema order and a line is refused for its
first fault:

* ``field_count`` - wrong number of fields (no column is named),
* ``bad_type`` - a non-empty field that does not parse,
* ``null_required`` - an empty business key,
* ``too_long`` - text over its declared limit, counted in characters.

Lines of a file that no schema covers are refused as ``unknown_file``.

Every test is a built-in expression, so parsing runs inside whole-stage
code generation on the executors and no line passes through Python.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vaultspark.sources.schemas import Field, StagingSpec

#: Shapes a non-empty field must have.  ``\z`` anchors at the very end, so a
#: trailing carriage return is a fault rather than a line terminator.
INTEGER_PATTERN = r"^-?[0-9]+\z"
TIMESTAMP_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?\z"
BOOLEAN_PATTERN = r"^(?i)(true|false|t|f|1|0)\z"
#: Boolean spellings read as true (any case); the others of the pattern are false.
TRUE_SPELLINGS = ("true", "t", "1")

#: Reasons, in the order they are tested within a column.
FIELD_COUNT = "field_count"
BAD_TYPE = "bad_type"
NULL_REQUIRED = "null_required"
TOO_LONG = "too_long"
UNKNOWN_FILE = "unknown_file"

_FIELDS = "_fields"


def _typed_value(raw: Column, field: Field) -> Column:
    """The field's value, NULL when empty or when it does not parse."""
    if field.kind == "bigint":
        return F.when(raw.rlike(INTEGER_PATTERN), raw.try_cast("bigint"))
    if field.kind == "timestamp":
        return F.when(raw.rlike(TIMESTAMP_PATTERN), raw.try_cast("timestamp_ntz"))
    if field.kind == "boolean":
        return F.when(raw.rlike(BOOLEAN_PATTERN), F.lower(raw).isin(*TRUE_SPELLINGS))
    return F.when(raw != F.lit(""), raw)


def _fault(raw: Column, value: Column, field: Field) -> Column:
    """The first fault of one field, or NULL."""
    empty = raw == F.lit("")
    fault = F.when(~empty & value.isNull(), F.lit(BAD_TYPE))
    if field.required:
        fault = fault.when(empty, F.lit(NULL_REQUIRED))
    if field.max_length is not None:
        fault = fault.when(F.length(raw) > field.max_length, F.lit(TOO_LONG))
    return fault


def _refusal(column_name: Column, reason: Column) -> Column:
    return F.struct(column_name.cast("string").alias("column_name"), reason.alias("reason"))


def first_fault(fields: Column, spec: StagingSpec) -> Column:
    """``(column_name, reason)`` of a split line's first fault; NULL for an accepted line."""
    faults = []
    for i, f in enumerate(spec.fields):
        raw = F.get(fields, i)
        fault = _fault(raw, _typed_value(raw, f), f)
        faults.append(F.when(fault.isNotNull(), _refusal(F.lit(f.name), fault)))
    return F.when(F.size(fields) != len(spec.fields), _refusal(F.lit(None), F.lit(FIELD_COUNT))).otherwise(F.coalesce(*faults))


def typed_fields(fields: Column, spec: StagingSpec) -> list[Column]:
    """The typed columns of a split line; NULL throughout where the number of fields is wrong."""
    count_ok = F.size(fields) == len(spec.fields)
    return [F.when(count_ok, _typed_value(F.get(fields, i), f)).cast(f.spark_type).alias(f.name) for i, f in enumerate(spec.fields)]


def classify_lines(lines: DataFrame, spec: StagingSpec, line_col: str = "line") -> DataFrame:
    """Adds the typed fields, ``reason`` and ``column_name`` to each line.

    ``reason`` is NULL for an accepted line.  All input columns are kept, so
    provenance such as ``file_path`` and ``line_no`` travels with the row.
    """
    fields = F.col(_FIELDS)
    with_fields = lines.withColumn(_FIELDS, F.split(F.col(line_col), ",", -1))
    fault = first_fault(fields, spec)
    keep = [F.col(c) for c in lines.columns]
    return with_fields.select(*keep, *typed_fields(fields, spec), fault["reason"].alias("reason"), fault["column_name"].alias("column_name"))


def classify_delivery(lines: DataFrame, specs: tuple[StagingSpec, ...]) -> DataFrame:
    """Every delivered line with the column at fault and the reason (NULL when accepted), in one pass over all files."""
    name, fault = file_kind(F.col("file_path")), _refusal(F.lit(None), F.lit(UNKNOWN_FILE))
    for spec in specs:
        fault = F.when(name.startswith(spec.file_prefix), first_fault(F.col(_FIELDS), spec)).otherwise(fault)
    classified = lines.withColumn(_FIELDS, F.split("line", ",", -1)).withColumn("_fault", fault)
    return classified.select("file_path", "line_no", "line", "_fault.column_name", "_fault.reason")


def accepted_rows(classified: DataFrame, spec: StagingSpec, *more: str) -> DataFrame:
    """The typed rows of the accepted lines, in declared column order, then the columns in ``more``."""
    return classified.where(F.col("reason").isNull()).select(*spec.field_names, *more)


def refused_rows(classified: DataFrame) -> DataFrame:
    """One row per refused line: where it came from, the line, the column at fault and why."""
    return classified.where(F.col("reason").isNotNull()).select("file_path", "line_no", "line", "column_name", "reason")


def file_kind(file_path: Column) -> Column:
    """The file's base name, whose start says which schema its lines follow."""
    return F.regexp_extract(file_path, r"([^/]*)$", 1)


def lines_of_kind(lines: DataFrame, spec: StagingSpec) -> DataFrame:
    """The delivered lines of files whose base name starts with the spec's prefix."""
    return lines.where(file_kind(F.col("file_path")).startswith(spec.file_prefix))
