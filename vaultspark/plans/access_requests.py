"""Answering access requests: every stored record that names a user, handed to that user alone."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vaultspark.session import new_workspace
from vaultspark.sources.tables import read_all_staging

#: The columns of each table that hold user ids, in the table's order.
USER_COLUMNS = {
    "users": ("id",),
    "chat_groups": ("admin_id",),
    "dialogs": ("message_from", "message_to"),
    "group_log": ("user_id", "user_id_from"),
}

RECORDS_SCHEMA = T.StructType(
    [
        T.StructField("user_id", T.LongType(), False),
        T.StructField("table_name", T.StringType(), False),
        T.StructField("roles", T.ArrayType(T.StringType()), False),
        T.StructField("record", T.ArrayType(T.StringType()), False),
    ]
)


def every_hundredth(user_id: Column) -> Column:
    """Users whose id is divisible by 100."""
    return user_id % 100 == 0


def _as_text(field: T.StructField) -> Column:
    value = F.col(f"`{field.name}`")
    return F.date_format(value, "yyyy-MM-dd HH:mm:ss.SSSSSS") if isinstance(field.dataType, T.TimestampNTZType) else value.cast("string")


def records_naming(rows: DataFrame, table: str, user_columns: tuple[str, ...], requested: Callable[[Column], Column]) -> DataFrame:
    """One row per requested user and row of the table that names them, with the columns that do.

    The request is tested where the row is read, so nothing is joined and rows that name nobody asked for go at once.
    """
    ids = F.array_distinct(F.array(*[F.when(requested(F.col(c)), F.col(c)) for c in user_columns]))
    named = rows.where(reduce(Column.__or__, [requested(F.col(c)) for c in user_columns])).withColumn("_user", F.explode(F.array_compact(ids)))
    roles = F.array_compact(F.array(*[F.when(F.col(c) == F.col("_user"), F.lit(c)) for c in user_columns]))
    return named.select(F.col("_user").alias("user_id"), F.lit(table).alias("table_name"), roles.alias("roles"), F.array(*map(_as_text, rows.schema)).alias("record"))


def write_user_records(tables: dict[str, DataFrame], path: str, requested: Callable[[Column], Column]) -> None:
    """Writes the records of each requested user to a folder of their own below ``path``.

    Spark deals the rows by user and splits users with very many records over several writers.
    """
    found = reduce(DataFrame.unionByName, [records_naming(tables[name], name, columns, requested) for name, columns in USER_COLUMNS.items()])
    found.hint("rebalance", "user_id").write.partitionBy("user_id").parquet(path)


def export_user_records(spark: SparkSession, data_dir: str, requested: Callable[[Column], Column] = every_hundredth) -> DataFrame:
    """Every stored record of the requested users, as text and as delivered; the users' folders read back."""
    path = new_workspace(spark, "user_records")
    write_user_records(read_all_staging(spark, data_dir), f"{path}/records", requested)
    return spark.read.schema(RECORDS_SCHEMA).parquet(f"{path}/records").select(*RECORDS_SCHEMA.fieldNames())


# ---- comparison query (DuckDB over the typed tables) ----------------------
EXPORT_USER_RECORDS_SQL = """
WITH named AS (
  SELECT 'users' AS table_name, [struct_pack(role := 'id', who := id)] AS names,
         [id::VARCHAR, chat_name, strftime(registration_dt, '%Y-%m-%d %H:%M:%S.%f'), country, age::VARCHAR] AS record FROM users
  UNION ALL
  SELECT 'chat_groups', [struct_pack(role := 'admin_id', who := admin_id)],
         [id::VARCHAR, admin_id::VARCHAR, group_name, strftime(registration_dt, '%Y-%m-%d %H:%M:%S.%f'), is_private::VARCHAR] FROM chat_groups
  UNION ALL
  SELECT 'dialogs', [struct_pack(role := 'message_from', who := message_from), struct_pack(role := 'message_to', who := message_to)],
         [message_id::VARCHAR, strftime(message_ts, '%Y-%m-%d %H:%M:%S.%f'), message_from::VARCHAR, message_to::VARCHAR, message, message_group::VARCHAR] FROM dialogs
  UNION ALL
  SELECT 'group_log', [struct_pack(role := 'user_id', who := user_id), struct_pack(role := 'user_id_from', who := user_id_from)],
         [group_id::VARCHAR, user_id::VARCHAR, user_id_from::VARCHAR, event, strftime(datetime, '%Y-%m-%d %H:%M:%S.%f')] FROM group_log
),
asked AS (SELECT *, unnest(list_distinct([n.who FOR n IN names IF n.who % 100 = 0])) AS user_id FROM named)
SELECT user_id, table_name, [n.role FOR n IN names IF n.who = user_id] AS roles, record FROM asked
"""
