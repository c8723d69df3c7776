"""Spec-driven Data Vault loaders: hubs, links and satellites.

Each loader is a pure function from DataFrames to the DataFrame of rows to
append, so one load is one Catalyst plan: the staging scan, the key
lookups (joins Spark plans by runtime size under AQE), the hash keys and an
anti join against the stored keys.

* A hub holds one row per business key; a stored row never changes, so the
  first load of a key fixes its time.
* A link holds one row per distinct pair of hub keys.  Each end is looked
  up in its hub by business key; a pair whose end is NULL or unknown is set
  aside (or skipped, or fails the load, per end).
* A satellite appends a snapshot of attributes for its parent keys on
  every load; it does not compare with stored rows.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vaultspark.functions.keys import hash_key

#: Default lineage of a batch: its load time and the source it came from.
DEFAULT_LOAD_DT = dt.datetime(2024, 2, 1, 0, 0, 0)
DEFAULT_LOAD_SRC = "s3"

LINEAGE_FIELDS = [
    T.StructField("load_dt", T.TimestampNTZType(), True),
    T.StructField("load_src", T.StringType(), True),
]


@dataclass(frozen=True)
class Batch:
    """One load: every row it appends carries the same ``load_dt`` and ``load_src``."""

    load_dt: dt.datetime = DEFAULT_LOAD_DT
    load_src: str = DEFAULT_LOAD_SRC

    @property
    def key(self) -> str:
        return f"{self.load_dt.isoformat(sep=' ')}|{self.load_src}"

    def load_dt_col(self) -> Column:
        return F.lit(self.load_dt.isoformat(sep=" ")).cast("timestamp_ntz")

    def stamp(self, df: DataFrame) -> DataFrame:
        return df.withColumn("load_dt", self.load_dt_col()).withColumn("load_src", F.lit(self.load_src))


# ---- specs ----------------------------------------------------------------
@dataclass(frozen=True)
class HubSpec:
    table: str
    hash_key: str
    business_key: str
    time_col: str
    source: str
    source_key: str
    source_time: str

    @property
    def schema(self) -> T.StructType:
        return T.StructType(
            [
                T.StructField(self.hash_key, T.LongType(), False),
                T.StructField(self.business_key, T.LongType(), True),
                T.StructField(self.time_col, T.TimestampNTZType(), True),
                *LINEAGE_FIELDS,
            ]
        )


#: What a link load does with a pair whose end is NULL or not in its hub:
#: set the pair aside (and look it up again in later batches), drop NULL
#: keys silently but set unknown ones aside, or fail the load.
SET_ASIDE = "set_aside"
SKIP = "skip"
ERROR = "error"


@dataclass(frozen=True)
class LinkEnd:
    hub: HubSpec
    source_col: str
    on_orphan: str = SET_ASIDE


@dataclass(frozen=True)
class LinkSpec:
    table: str
    hash_key: str
    ends: tuple[LinkEnd, LinkEnd]
    key_columns: tuple[str, str]
    source: str
    distribute_by: str | None = None

    @property
    def schema(self) -> T.StructType:
        return T.StructType(
            [T.StructField(self.hash_key, T.LongType(), False)]
            + [T.StructField(c, T.LongType(), False) for c in self.key_columns]
            + LINEAGE_FIELDS
        )

    @property
    def orphan_schema(self) -> T.StructType:
        return T.StructType(
            [T.StructField(e.source_col, T.LongType(), True) for e in self.ends]
            + [T.StructField("missing", T.StringType(), True)]
            + LINEAGE_FIELDS
        )


@dataclass(frozen=True)
class HubSatelliteSpec:
    """A satellite of a hub: the hub's keys joined to every staging line of their business key."""

    table: str
    hub: HubSpec
    source: str
    attributes: tuple[tuple[str, T.DataType], ...]

    @property
    def parent_key(self) -> str:
        return self.hub.hash_key

    @property
    def schema(self) -> T.StructType:
        return T.StructType(
            [T.StructField(self.parent_key, T.LongType(), False)]
            + [T.StructField(n, t, True) for n, t in self.attributes]
            + LINEAGE_FIELDS
        )


@dataclass(frozen=True)
class TableSpec:
    """Any vault table: its name, schema, distribution key and parent references."""

    table: str
    schema: T.StructType
    distribute_by: str
    primary_key: str | None = None
    references: tuple[tuple[str, str, str], ...] = field(default_factory=tuple)


# ---- loaders --------------------------------------------------------------
def hub_candidates(stage: DataFrame, spec: HubSpec) -> DataFrame:
    """One row per business key of the batch, with its earliest non-NULL time."""
    per_key = (
        stage.where(F.col(spec.source_key).isNotNull())
        .groupBy(spec.source_key)
        .agg(F.min(spec.source_time).alias(spec.time_col))
    )
    return per_key.select(
        hash_key(spec.source_key).alias(spec.hash_key),
        F.col(spec.source_key).cast("bigint").alias(spec.business_key),
        F.col(spec.time_col).cast("timestamp_ntz").alias(spec.time_col),
    )


def load_hub(stage: DataFrame, spec: HubSpec, stored: DataFrame, batch: Batch) -> DataFrame:
    """Rows to append to a hub: business keys of the batch whose hash key is not stored yet."""
    new = hub_candidates(stage, spec).join(stored.select(spec.hash_key), spec.hash_key, "left_anti")
    return batch.stamp(new)


def _end_alias(i: int) -> str:
    return f"_bk{i}"


def look_up(rows: DataFrame, column: str, known: DataFrame, spread_by: str) -> DataFrame:
    """``rows`` left joined to ``known`` on ``column``, which is unique there.

    Rows without a value match nothing; they are dealt by ``spread_by``,
    since by their key all of them would meet in one task.
    """
    spread = F.when(F.col(column).isNull(), F.xxhash64(spread_by)).otherwise(F.lit(0).cast("bigint"))
    joined = rows.withColumn("_spread", spread).join(known.withColumn("_spread", F.lit(0).cast("bigint")), [column, "_spread"], "left")
    return joined.drop("_spread")


def link_pairs(stage: DataFrame, spec: LinkSpec, hubs: dict[str, DataFrame]) -> DataFrame:
    """Distinct business-key pairs of the batch, each end with its hub's hash key (NULL where the hub does not know it).

    Rows whose key of a ``skip`` end is NULL leave before the join, where they would all meet in one task.
    """
    for end in spec.ends:
        if end.on_orphan == SKIP:
            stage = stage.where(F.col(end.source_col).isNotNull())
    pairs = stage.select(*[F.col(e.source_col).cast("bigint").alias(_end_alias(i)) for i, e in enumerate(spec.ends)]).distinct()
    for i, end in enumerate(spec.ends):
        known = hubs[end.hub.table].select(F.col(end.hub.business_key).alias(_end_alias(i)), F.col(end.hub.hash_key).alias(f"_known{i}"))
        pairs = look_up(pairs, _end_alias(i), known, _end_alias(1 - i))
    return pairs


def _resolved(pairs: DataFrame, spec: LinkSpec) -> Column:
    return F.col("_known0").isNotNull() & F.col("_known1").isNotNull()


def link_orphans(pairs: DataFrame, spec: LinkSpec, batch: Batch) -> DataFrame:
    """Pairs set aside: an end that is NULL or absent from its hub.

    An end declared ``skip`` drops its NULL keys silently (a direct message
    has no group); its unknown keys are still set aside, so a later batch
    that delivers the parent can resolve them.
    """
    missing = F.concat_ws(",", *[F.when(F.col(f"_known{i}").isNull(), F.lit(e.source_col)) for i, e in enumerate(spec.ends)])
    skipped = F.lit(False)
    for i, e in enumerate(spec.ends):
        if e.on_orphan == SKIP:
            skipped = skipped | F.col(_end_alias(i)).isNull()
    orphans = pairs.where(~_resolved(pairs, spec) & ~skipped).select(
        *[F.col(_end_alias(i)).alias(e.source_col) for i, e in enumerate(spec.ends)], missing.alias("missing")
    )
    return batch.stamp(orphans)


def link_candidates(pairs: DataFrame, spec: LinkSpec) -> DataFrame:
    """Resolved pairs as hub keys and the link key hashed from them in the spec's order."""
    hub_keys = [F.col(f"_known{i}").alias(e.hub.hash_key) for i, e in enumerate(spec.ends)]
    resolved = pairs.where(_resolved(pairs, spec)).select(*hub_keys)
    with_key = resolved.withColumn(spec.hash_key, hash_key(*[e.hub.hash_key for e in spec.ends]))
    return with_key.select(spec.hash_key, *spec.key_columns)


def load_link(pairs: DataFrame, spec: LinkSpec, stored: DataFrame, batch: Batch) -> DataFrame:
    """Rows to append to a link: resolved pairs whose link key is not stored yet."""
    new = link_candidates(pairs, spec).join(stored.select(spec.hash_key), spec.hash_key, "left_anti")
    return batch.stamp(new)


def load_hub_satellite(stage: DataFrame, spec: HubSatelliteSpec, hub: DataFrame, batch: Batch) -> DataFrame:
    """A snapshot: every stored hub key joined to every staging line of its business key.

    A hub key with no line in this batch gives one row of NULL attributes.
    """
    bk = spec.hub.business_key
    keys = hub.select(spec.hub.hash_key, bk)
    lines = stage.select(
        F.col(spec.hub.source_key).cast("bigint").alias(bk), *[F.col(n).cast(t).alias(n) for n, t in spec.attributes]
    ).where(F.col(bk).isNotNull())
    snapshot = keys.join(lines, bk, "left").select(spec.hub.hash_key, *[n for n, _ in spec.attributes])
    return batch.stamp(snapshot)
