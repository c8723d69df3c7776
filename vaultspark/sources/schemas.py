"""Declared schemas of the four delivered files and their staging tables.

Fields bind by position.  ``max_length`` is the declared character limit of
a text field; ``required`` marks the business key that may not be empty.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

_SPARK_TYPES = {
    "bigint": T.LongType(),
    "timestamp": T.TimestampNTZType(),
    "text": T.StringType(),
    "boolean": T.BooleanType(),
}


@dataclass(frozen=True)
class Field:
    name: str
    kind: str
    required: bool = False
    max_length: int | None = None

    @property
    def spark_type(self) -> T.DataType:
        return _SPARK_TYPES[self.kind]


@dataclass(frozen=True)
class StagingSpec:
    """One delivered file type: the table it stages into and how its lines are typed."""

    table: str
    file_prefix: str
    fields: tuple[Field, ...]
    key: str | None = None
    generated_id: str | None = None
    #: The column in which people write what they like, commas included.
    free_text: str | None = None

    @property
    def field_names(self) -> list[str]:
        return [f.name for f in self.fields]

    @property
    def schema(self) -> T.StructType:
        return T.StructType([T.StructField(f.name, f.spark_type, True) for f in self.fields])

    @property
    def table_schema(self) -> T.StructType:
        """The stored staging table: the generated id (if any) first, then the fields."""
        lead = [T.StructField(self.generated_id, T.LongType(), False)] if self.generated_id else []
        return T.StructType(lead + list(self.schema.fields))


USERS = StagingSpec(
    table="users",
    file_prefix="users",
    key="id",
    free_text="chat_name",
    fields=(
        Field("id", "bigint", required=True),
        Field("chat_name", "text", max_length=200),
        Field("registration_dt", "timestamp"),
        Field("country", "text", max_length=200),
        Field("age", "bigint"),
    ),
)

GROUPS = StagingSpec(
    table="chat_groups",
    file_prefix="groups",
    key="id",
    free_text="group_name",
    fields=(
        Field("id", "bigint", required=True),
        Field("admin_id", "bigint"),
        Field("group_name", "text", max_length=100),
        Field("registration_dt", "timestamp"),
        Field("is_private", "boolean"),
    ),
)

DIALOGS = StagingSpec(
    table="dialogs",
    file_prefix="dialogs",
    key="message_id",
    free_text="message",
    fields=(
        Field("message_id", "bigint", required=True),
        Field("message_ts", "timestamp"),
        Field("message_from", "bigint"),
        Field("message_to", "bigint"),
        Field("message", "text", max_length=1000),
        Field("message_group", "bigint"),
    ),
)

GROUP_LOG = StagingSpec(
    table="group_log",
    file_prefix="group_log",
    generated_id="id",
    fields=(
        Field("group_id", "bigint"),
        Field("user_id", "bigint"),
        Field("user_id_from", "bigint"),
        Field("event", "text", max_length=100),
        Field("datetime", "timestamp"),
    ),
)

#: All delivered file types, in the order a delivery is loaded.
STAGING_SPECS = (GROUPS, USERS, DIALOGS, GROUP_LOG)

#: Declared references between staging tables: child table, child column, parent table, parent column.
REFERENCES = (
    ("dialogs", "message_from", "users", "id"),
    ("dialogs", "message_to", "users", "id"),
    ("chat_groups", "admin_id", "users", "id"),
    ("group_log", "user_id", "users", "id"),
    ("group_log", "user_id_from", "users", "id"),
    ("dialogs", "message_group", "chat_groups", "id"),
    ("group_log", "group_id", "chat_groups", "id"),
)


def spec_for_table(table: str) -> StagingSpec:
    for spec in STAGING_SPECS:
        if spec.table == table:
            return spec
    raise KeyError(table)
