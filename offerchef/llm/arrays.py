"""NumPy helpers for vectorized processing of many short rows as one flat array."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa


@dataclass(frozen=True)
class Ragged:
    """A ragged array of variable-length rows, stored contiguously in ``values``."""

    values: np.ndarray
    sizes: np.ndarray

    @classmethod
    def from_arrow(cls, lists: pa.ListArray) -> "Ragged":
        sizes = lists.value_lengths().fill_null(0).to_numpy().astype(np.int64)
        return cls(lists.flatten().to_numpy(zero_copy_only=False), sizes)

    @classmethod
    def from_rows(cls, rows: Sequence[np.ndarray]) -> "Ragged":
        values = np.concatenate(rows) if len(rows) else np.zeros(0, np.int64)
        return cls(values, np.array([len(row) for row in rows], np.int64))

    def to_arrow(self) -> pa.ListArray:
        return pa.ListArray.from_arrays(self.offsets, self.values)

    def __len__(self) -> int:
        return len(self.sizes)

    def __iter__(self) -> Iterator[np.ndarray]:
        bounds = self.offsets.tolist()
        return (self.values[start:end] for start, end in zip(bounds, bounds[1:]))

    @cached_property
    def offsets(self) -> np.ndarray:
        return np.concatenate([[0], np.cumsum(self.sizes)])

    @property
    def starts(self) -> np.ndarray:
        return self.offsets[:-1]

    @cached_property
    def owners(self) -> np.ndarray:
        """The row index of each value."""
        return np.repeat(np.arange(len(self)), self.sizes)

    def like(self, values: np.ndarray) -> "Ragged":
        return Ragged(values, self.sizes)

    def slices(self, starts: np.ndarray, sizes: np.ndarray) -> "Ragged":
        """Build a ragged array whose rows are the given slices of ``values``."""
        return Ragged(self.values[concat_ranges(starts, sizes)], sizes)

    def take(self, indices: np.ndarray) -> "Ragged":
        return self.slices(self.starts[indices], self.sizes[indices])

    def where(self, mask: np.ndarray) -> "Ragged":
        return Ragged(
            self.values[mask], np.bincount(self.owners[mask], minlength=len(self))
        )

    def reduce(self, ufunc: np.ufunc) -> np.ndarray:
        """Reduce each row with ``ufunc``. Empty rows reduce to zero."""
        non_empty = self.sizes > 0
        reduced = ufunc.reduceat(self.values, self.starts[non_empty])
        result = np.zeros((len(self), *reduced.shape[1:]), reduced.dtype)
        result[non_empty] = reduced
        return result

    def distinct(self) -> "Ragged":
        """Return each row's distinct values in ascending order."""
        sorted_rows = self.like(self.values.copy())
        for row in sorted_rows:
            row.sort()
        return sorted_rows.where(is_run_start(sorted_rows.values, sorted_rows.owners))

    def steps(self, backward: bool = False) -> list[np.ndarray]:
        """Return the flat indices of every row's first value, then second value, and so on.

        Longer rows come first, so a vectorized recurrence only has to truncate its state.
        """
        order = np.argsort(-self.sizes, kind="stable")
        sizes = self.sizes[order]
        origins = self.starts[order] + (sizes - 1 if backward else 0)
        n_active_rows = np.searchsorted(-sizes, -np.arange(sizes.max(initial=0)))
        return [
            origins[:n] + (-step if backward else step)
            for step, n in enumerate(n_active_rows)
        ]


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + size)`` for every (start, size) pair."""
    return np.repeat(starts - (np.cumsum(sizes) - sizes), sizes) + np.arange(
        sizes.sum()
    )


def is_run_start(*columns: np.ndarray) -> np.ndarray:
    """Return a mask of the rows that differ from the previous row in any column."""
    differs = np.ones(len(columns[0]), bool)
    differs[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return differs


def run_lengths(is_start: np.ndarray) -> np.ndarray:
    return np.diff(np.flatnonzero(is_start), append=len(is_start))


def split_by_weight(weights: np.ndarray, limit: int) -> list[slice]:
    """Split rows into consecutive slices, each weighing under ``limit`` excluding its last row."""
    prefix_sums = np.cumsum(weights, dtype=np.int64) - weights
    bounds = [
        *np.flatnonzero(is_run_start(prefix_sums // limit)).tolist(),
        len(weights),
    ]
    return [slice(start, end) for start, end in zip(bounds, bounds[1:])]


def mix(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit integers with the bijective SplitMix64 mixing function."""
    bits = values.view(np.uint64) + np.uint64(0x9E3779B97F4A7C15)
    bits ^= bits >> np.uint64(30)
    bits *= np.uint64(0xBF58476D1CE4E5B9)
    bits ^= bits >> np.uint64(27)
    bits *= np.uint64(0x94D049BB133111EB)
    bits ^= bits >> np.uint64(31)
    return bits.view(np.int64)


def combine(first: np.ndarray, second: np.ndarray | int) -> np.ndarray:
    """Combine two hashes into one order-dependent hash."""
    return mix(first * 0x2545F4914F6CDD1D + second)


def pack_rows(matrix: np.ndarray) -> pa.Array:
    """Pack each matrix row into one binary value, which Spark transfers faster than an array."""
    row_bytes = matrix.shape[1] * matrix.itemsize
    buffers = [None, pa.py_buffer(matrix.tobytes())]
    return pa.Array.from_buffers(pa.binary(row_bytes), len(matrix), buffers).cast(
        pa.binary()
    )


def unpack_rows(packed: pa.Array, dtype: type | str) -> np.ndarray:
    """Unpack the output of ``pack_rows`` into a matrix. Requires at least one row."""
    return np.frombuffer(concat_bytes(packed), dtype).reshape(len(packed), -1)


def concat_bytes(values: pa.Array) -> pa.Buffer:
    """Return the concatenated bytes of a string or binary array, which must not contain nulls."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    bounds = np.frombuffer(offsets, np.int64)[values.offset :]
    return data[int(bounds[0]) : int(bounds[len(values)])]
