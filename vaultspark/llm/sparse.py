"""Sparse matrices in compressed rows, kept as plain arrays."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass
class SparseRows:
    """Row ``i`` has the non-zero ``values`` at ``columns`` between ``starts[i]`` and ``starts[i + 1]``."""

    starts: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    @classmethod
    def of_places(cls, rows: np.ndarray, columns: np.ndarray, n_rows: int) -> SparseRows:
        """A matrix with a one at each ``(row, column)``; ``rows`` must not decrease."""
        starts = np.concatenate([[0], np.cumsum(np.bincount(rows, minlength=n_rows))])
        return cls(starts, columns, np.ones(len(columns), np.int64))

    def row_of_each(self) -> np.ndarray:
        """The row of every non-zero value."""
        return np.repeat(np.arange(len(self.starts) - 1), np.diff(self.starts))

    def times(self, other: SparseRows, width: int) -> SparseRows:
        """The matrix product, for an ``other`` of ``width`` columns.

        Row by row after Gustavson: each non-zero value of a row picks a row
        of ``other``, scaled by it, and what falls on one column is added up.
        """
        picked = np.diff(other.starts)[self.columns]
        source = np.repeat(np.arange(len(self.columns)), picked)
        inside = np.arange(len(source)) - np.repeat(np.cumsum(picked) - picked, picked)
        at = other.starts[self.columns][source] + inside
        place = self.row_of_each()[source] * width + other.columns[at]
        value = self.values[source] * other.values[at]
        if np.any(place[1:] < place[:-1]):
            order = np.argsort(place, kind="stable")
            place, value = place[order], value[order]
        first = np.flatnonzero(np.append(True, place[1:] != place[:-1])[: len(place)])
        summed = np.add.reduceat(value, first) if len(first) else value
        rows, columns = np.divmod(place[first], width) if width else (place, place)
        product = SparseRows.of_places(rows, columns, len(self.starts) - 1)
        product.values = summed
        return product
