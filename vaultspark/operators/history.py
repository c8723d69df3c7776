"""Validity periods of attributes that arrive as full records, batch by batch.

Closed periods are only ever added; the open ones are replaced by each
batch.  So a batch reads and writes one row per key, however long the
history is.  Each batch commits through the store's load log: loading it
again changes nothing, and a batch that stopped half-way is finished.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vaultspark.operators.store import TableStore

VALID_FROM = T.StructField("valid_from", T.TimestampNTZType(), False)
VALID_TO = T.StructField("valid_to", T.TimestampNTZType(), True)


class AttributeHistory:
    """The periods of one kind of record, in two tables of a store: ``<name>_closed`` and ``<name>_open``."""

    def __init__(self, store: TableStore, name: str, key: T.StructField, attributes: list[T.StructField]):
        self.store, self.closed, self.open = store, f"{name}_closed", f"{name}_open"
        self.key, self.attributes = key.name, [a.name for a in attributes]
        self.open_schema = T.StructType([key, *attributes, VALID_FROM])
        self.schema = T.StructType([key, *attributes, VALID_FROM, VALID_TO])

    def load(self, records: DataFrame, loaded_at: dt.datetime) -> None:
        """Take in one batch: one record per key, whose attributes hold from ``loaded_at`` on.

        Keys not in the batch keep what they have; an attribute set equal to
        the open one (NULL equals NULL) changes nothing.  Batches come in
        the order of their times; an earlier one that was never loaded is
        refused.
        """
        batch = loaded_at.isoformat(sep=" ")
        if self.store.committed(self.open, batch):
            return
        later = [e.batch_key for e in self.store.live_entries(self.open) if e.batch_key and e.batch_key > batch]
        if later:
            raise ValueError(f"a batch of {later[-1]} has already been loaded; {batch} comes too late")
        time = F.lit(batch).cast("timestamp_ntz")
        before = self.store.read_entry(self.store.latest_before(self.open, batch), self.open_schema)
        new = records.select(self.key, F.struct(*self.attributes).alias("new"))
        both = before.select(self.key, F.struct(*self.attributes).alias("old"), "valid_from").join(new, self.key, "full")
        changed = F.col("new").isNotNull() & ~F.col("new").eqNullSafe(F.col("old"))
        ended = both.where(changed & F.col("old").isNotNull()).select(self.key, "old.*", "valid_from", time.alias("valid_to"))
        self.store.append_once(self.closed, ended, batch)
        current = F.when(changed, F.col("new")).otherwise(F.col("old"))
        opened = both.select(self.key, current.alias("now"), F.when(changed, time).otherwise(F.col("valid_from")).alias("valid_from"))
        self.store.append_once(self.open, opened.select(self.key, "now.*", "valid_from"), batch)

    def periods(self) -> DataFrame:
        """All periods; the open ones have no ``valid_to``."""
        latest = [e for e in self.store.live_entries(self.open) if e.path][-1:]
        now = self.store.read_entry(latest[0] if latest else None, self.open_schema).withColumn("valid_to", F.lit(None).cast("timestamp_ntz"))
        return reduce(DataFrame.unionByName, [self.store.read(self.closed, self.schema), now]).select(*self.schema.fieldNames())
