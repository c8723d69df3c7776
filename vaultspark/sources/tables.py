"""Reading stored tables by name from a folder of Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vaultspark.session import join_path
from vaultspark.sources.schemas import STAGING_SPECS, StagingSpec


def table_path(folder: str, name: str) -> str:
    return join_path(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A table stored as ``<folder>/<name>.parquet``."""
    return spark.read.parquet(table_path(folder, name))


def read_staging(spark: SparkSession, folder: str, spec: StagingSpec) -> DataFrame:
    """A typed staging table with its declared columns, in declared order and types.

    Column pruning and filters still reach the Parquet scan: the select and
    casts are projections Catalyst pushes through.
    """
    df = read_table(spark, folder, spec.table)
    return df.select([F.col(f.name).cast(f.spark_type).alias(f.name) for f in spec.fields])


def read_all_staging(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """The four typed staging tables, keyed by table name."""
    return {spec.table: read_staging(spark, folder, spec) for spec in STAGING_SPECS}


def read_landing_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Delivered text lines as ``(file_path, line_no, line)``."""
    return read_table(spark, folder, "landing_lines").select("file_path", "line_no", "line")
