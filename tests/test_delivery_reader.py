"""Reading delivery folders in place: an exact round trip of numbered lines, across file splits."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from table_helpers import data_dir
from vaultspark.session import new_workspace
from vaultspark.sources.landing import preview, read_delivery
from vaultspark.sources.tables import read_landing_lines


def _write_files(spark, lines, root):
    """Writes each delivered file's lines, in order, as one text file named after it."""
    for (path,) in lines.select("file_path").distinct().collect():
        name = os.path.basename(path)
        rows = lines.where(F.col("file_path") == path).orderBy("line_no").select("line").coalesce(1)
        rows.write.option("lineSep", "\n").text(os.path.join(root, name))


def test_round_trip_keeps_every_line_and_number(spark):
    original = read_landing_lines(spark, data_dir("odd"))
    root = new_workspace(spark, "t_delivery")
    _write_files(spark, original, root)
    previous = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        back = read_delivery(spark, root, "part-*")
        folder = F.regexp_extract("file_path", r"([^/]+)/part-[^/]*$", 1)
        got = back.select(folder.alias("name"), "line_no", "line")
        expected = original.select(F.regexp_extract("file_path", r"([^/]*)$", 1).alias("name"), "line_no", "line")
        assert expected.where(F.col("line").startswith("\ufeff")).count() > 0
        assert got.count() == expected.count()
        assert got.exceptAll(expected).count() == 0
        assert back.rdd.getNumPartitions() > 1
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", previous)


def test_preview_keeps_first_lines_of_every_file(spark):
    lines = read_landing_lines(spark, data_dir("odd"))
    first = preview(lines, 3)
    files = lines.select("file_path").distinct().count()
    assert first.select("file_path").distinct().count() == files
    assert first.where(F.col("line_no") > 3).count() == 0
    assert first.count() == lines.where(F.col("line_no") <= 3).count()
