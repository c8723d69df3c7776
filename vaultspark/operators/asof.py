"""The state in force at each moment, from two event streams merged by one sort.

Changes and observations of a key are sorted together over all tasks.  Each
task runs once over its rows and keeps the last change it saw.  Where a key
goes on from one task into the next, the state it is in travels with one
small record per task, so a key with a third of all rows is shared by many
tasks and no observation is joined to the changes of its key.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vaultspark.session import checkpoint_root

#: An observation's state before any change, and where only an earlier task can tell.
NONE, OPEN = 0, -1
OBSERVATION = 1 << 30

_COUNTED = "part int, key bigint, owner bigint, state int, n bigint, last_key bigint, last_owner bigint, last_state int"


def counts_by_state(changes: DataFrame, observations: DataFrame) -> DataFrame:
    """``(key, state, n)``: how many observations of each key met which state.

    Both inputs have bigint columns ``key`` and ``owner`` (together what has
    a state) and a column ``at``; ``changes`` also have a positive int
    ``state``.  A change counts from its own moment on; of several at one
    moment, the greatest state wins.  Without one, the state is 0.
    """
    spark = changes.sparkSession
    checkpoint_root(spark)
    order = ["key", "owner", "at", "state"]
    rows = changes.select(*order).unionByName(observations.select("key", "owner", "at", F.lit(OBSERVATION).alias("state")))
    dealt = rows.repartitionByRange(*order).sortWithinPartitions(*order).select("key", "owner", "state")

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, last, first = TaskContext.get().partitionId(), None, None
        names = [c.split()[0] for c in _COUNTED.split(", ")]
        for batch in batches:
            if not batch.num_rows:
                continue
            key, owner, state = (c.to_numpy() for c in batch.columns)
            at = np.arange(len(key))
            first = first or (int(key[0]), int(owner[0]))
            before = last or (*first, OPEN)
            fresh = np.append((key[0], owner[0]) != before[:2], (key[1:] != key[:-1]) | (owner[1:] != owner[:-1]))
            start = np.maximum.accumulate(np.where(fresh, at, -1))
            change = np.maximum.accumulate(np.where(state != OBSERVATION, at, -1))
            met = np.where(change >= np.maximum(start, 0), state[change], np.where(start < 0, before[2], NONE))
            last = int(key[-1]), int(owner[-1]), int(met[-1])
            seen = state == OBSERVATION
            pairs, n = np.unique(np.stack([key[seen], met[seen]]), axis=1, return_counts=True)
            columns = [pa.array(pairs[0], pa.int64()), pa.array(np.full(len(n), first[1])), pa.array(pairs[1], pa.int32()), pa.array(n)]
            yield pa.RecordBatch.from_arrays([pa.array([part] * len(n), pa.int32()), *columns, *(pa.nulls(len(n), t) for t in (pa.int64(), pa.int64(), pa.int32()))], names)
        if last:
            values = (part, *first, None, None, *last)
            types = (pa.int32(), pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.int32())
            yield pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(values, types)], names)

    counted = dealt.mapInArrow(count, _COUNTED).checkpoint()
    # one record for each task: the state in which its first key comes from the tasks before
    brought, last = [(-1, NONE)], None
    for end in sorted(counted.where("last_key IS NOT NULL").collect(), key=lambda r: r.part):
        state = last[2] if last and last[:2] == (end.key, end.owner) else NONE
        brought.append((end.part, state))
        last = end.last_key, end.last_owner, state if end.last_state == OPEN else end.last_state
    entering = F.broadcast(spark.createDataFrame(brought, "part int, entering int"))
    known = F.when(F.col("state") == OPEN, F.col("entering")).otherwise(F.col("state"))
    return counted.where("n IS NOT NULL").join(entering, "part").groupBy("key", known.alias("state")).agg(F.sum("n").alias("n"))
