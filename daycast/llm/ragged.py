"""Ragged arrays: variable-length numeric lists stored as flat value and offset arrays."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each list, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first element of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return is_run_start


@dataclass(frozen=True)
class Ragged:
    """A ragged array in which list ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def from_lists(cls, lists: pa.ListArray) -> "Ragged":
        return cls(
            lists.flatten().to_numpy(),
            lengths_to_offsets(lists.value_lengths().to_numpy()),
        )

    @classmethod
    def from_binary(cls, column: pa.Array | pa.ChunkedArray, dtype: str) -> "Ragged":
        lengths = pc.binary_length(column).to_numpy() // np.dtype(dtype).itemsize
        return cls(
            np.frombuffer(b"".join(column.to_pylist()), dtype),
            lengths_to_offsets(lengths),
        )

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    def owners(self) -> np.ndarray:
        """Return the parent list index of each value."""
        return np.repeat(np.arange(len(self.offsets) - 1), self.lengths)

    def sums(self) -> np.ndarray:
        """Return the exact sum of each list of integers."""
        return np.diff(lengths_to_offsets(self.values)[self.offsets])

    def filter(self, mask: np.ndarray) -> "Ragged":
        return Ragged(self.values[mask], lengths_to_offsets(mask)[self.offsets])

    def expand(self, lookup: "Ragged") -> "Ragged":
        """Replace each value with the elements of the list at that index in ``lookup``."""
        lengths = lookup.lengths[self.values]
        return Ragged(
            lookup.values[concat_ranges(lookup.offsets[self.values], lengths)],
            lengths_to_offsets(lengths)[self.offsets],
        )

    def to_lists(self) -> pa.ListArray:
        return pa.ListArray.from_arrays(pa.array(self.offsets, pa.int32()), self.values)

    def to_binary(self, dtype: str) -> pa.BinaryArray:
        """Serialize each list to raw bytes, which Spark transfers much faster than an array column."""
        values = np.ascontiguousarray(self.values, dtype)
        offsets = pa.array(self.offsets * values.itemsize, pa.int32())
        return pa.Array.from_buffers(
            pa.binary(),
            len(offsets) - 1,
            [None, offsets.buffers()[1], pa.py_buffer(values)],
        )
