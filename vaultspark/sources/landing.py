"""Delivered files as numbered lines, read in place and in parallel.

A delivery is a folder (local, HDFS or an object store reached through a
Hadoop connector configured on the session) of comma-delimited text files.
Reading it gives one row per line: ``(file_path, line_no, line)``.  Large
files are split across tasks; line numbers are still exact because each
split's lines are counted first and every split is offset by the lines of
the splits before it in the same file.  No file is read by one task whole
and nothing passes through the driver.  The scan is deterministic, so the
two passes over it (counting, then numbering) see the same splits.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def read_delivery(spark: SparkSession, uri: str, pattern: str = "*") -> DataFrame:
    """Lines of every file under ``uri`` matching ``pattern`` as ``(file_path, line_no, line)``.

    Lines keep their exact text, a carriage return before the line break
    included.  Hadoop's line reader drops a UTF-8 byte-order mark at the start
    of a file; the file is then longer than its lines, and the mark is put back.
    """
    raw = (
        spark.read.option("lineSep", "\n")
        .option("pathGlobFilter", pattern)
        .option("recursiveFileLookup", "true")
        .text(uri)
        .select(
            F.col("_metadata.file_path").alias("file_path"),
            F.col("_metadata.file_block_start").alias("_split"),
            F.col("_metadata.file_size").alias("_size"),
            F.monotonically_increasing_id().alias("_pos"),
            F.col("value").alias("line"),
        )
    )
    splits = raw.groupBy("file_path", "_split", "_size").agg(
        F.min("_pos").alias("_first"), F.count(F.lit(1)).alias("_lines"), F.sum(F.octet_length("line") + 1).alias("_bytes")
    )
    before = Window.partitionBy("file_path").orderBy("_split").rowsBetween(Window.unboundedPreceding, -1)
    # three bytes go missing with the mark; a last line without a line break makes up for one of them
    marked = F.col("_size") - F.sum("_bytes").over(Window.partitionBy("file_path")) >= 2
    offsets = splits.select(
        "file_path", "_split", "_first", F.coalesce(F.sum("_lines").over(before), F.lit(0)).alias("_offset"), marked.alias("_marked")
    )
    line_no = (F.col("_pos") - F.col("_first") + F.col("_offset") + 1).cast("bigint")
    line = F.when(F.col("_marked") & (line_no == 1), F.concat(F.lit("\ufeff"), "line")).otherwise(F.col("line"))
    return raw.join(offsets, ["file_path", "_split"]).select("file_path", line_no.alias("line_no"), line.alias("line"))


def preview(lines: DataFrame, n: int = 10) -> DataFrame:
    """The first ``n`` lines of every file (all lines of a shorter file)."""
    return lines.where(F.col("line_no") <= n).select("file_path", "line_no", "line")
