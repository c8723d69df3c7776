"""Small helpers for functions that Spark maps over Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame


def whole_groups(batches: Iterable[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """Tables that each hold every row of one key, from batches sorted by ``keys``.

    Only the group being read is held in memory.
    """
    held: list[pa.RecordBatch] = []
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        columns = [batch.column(k).to_pylist() for k in keys]
        rows = list(zip(*columns))
        start = 0
        for i, key in enumerate(rows):
            if key != last:
                if i > start:
                    held.append(batch.slice(start, i - start))
                if held:
                    yield pa.Table.from_batches(held)
                held, start, last = [], i, key
        held.append(batch.slice(start))
    if held:
        yield pa.Table.from_batches(held)


def as_long(values: np.ndarray) -> np.ndarray:
    """Unsigned 64-bit hashes as the signed longs that Spark stores."""
    return values.view(np.int64)


def unused_name(taken: Iterable[str], name: str) -> str:
    """``name``, with underscores put before it until no column in ``taken`` has it (letter case aside)."""
    lower = {t.lower() for t in taken}
    while name.lower() in lower:
        name = "_" + name
    return name


def summed_arrays(df: DataFrame, partial: Callable[[Iterator[pa.RecordBatch]], np.ndarray], rows: int) -> np.ndarray:
    """The sum over all tasks of the matrices (of ``rows`` rows) that ``partial`` makes of its task's batches.

    The rows of the matrices are summed by different tasks, so the caller
    receives one matrix however many tasks there are: one column of zeros if
    there is none.
    """

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matrix = partial(batches)
        yield pa.RecordBatch.from_arrays([pa.array(range(rows)), pa.array([r.tobytes() for r in matrix], pa.binary())], ["row", "part"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in whole_groups(batches, ["row"]):
            total = sum(np.frombuffer(p, np.float64) for p in group.column("part").to_pylist())
            yield pa.RecordBatch.from_arrays([group.column("row").combine_chunks()[:1], pa.array([total.tobytes()], pa.binary())], ["row", "part"])

    schema = "row bigint, part binary"
    parts = df.mapInArrow(emit, schema).repartition("row").sortWithinPartitions("row").mapInArrow(add, schema).collect()
    if not parts:
        return np.zeros((rows, 1))
    return np.stack([np.frombuffer(part, np.float64) for _, part in sorted((r.row, bytes(r.part)) for r in parts)])
