"""Conversions between variable-length Arrow arrays and flat NumPy arrays."""

import numpy as np
import pyarrow as pa


def byte_view(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all strings and the offsets that delimit each string."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert list lengths to start offsets, followed by the end offset of the last list."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the parent list for each flattened element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def group_into_lists(
    values: pa.Array | np.ndarray, parent_indices: np.ndarray, n_lists: int
) -> pa.ListArray:
    """Group values into lists by ``parent_indices``, which must be sorted in ascending order."""
    offsets = np.searchsorted(parent_indices, np.arange(n_lists + 1))
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def concat_lists_by_group(
    lists: pa.ListArray, parent_indices: np.ndarray, n_lists: int
) -> pa.ListArray:
    """Like :func:`group_into_lists`, but concatenate list values within each group."""
    group_offsets = np.searchsorted(parent_indices, np.arange(n_lists + 1))
    return pa.ListArray.from_arrays(lists.offsets.take(group_offsets), lists.values)


def to_struct_array(**fields: pa.Array | np.ndarray) -> pa.StructArray:
    """Build a struct array from named arrays of equal length."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


class SliceHasher:
    """Compute polynomial hashes modulo 2**64 of arbitrary array slices using a prefix sum."""

    BASE = 0x9E3779B97F4A7C15

    def __init__(self) -> None:
        self._powers = self._inverses = self._sums = np.zeros(0, np.uint64)

    def load(self, symbols: np.ndarray) -> None:
        """Precompute the prefix sums for ``symbols``, used by later calls to :meth:`between`."""
        size = len(symbols)
        if size > len(self._powers):
            self._powers, self._inverses = (
                np.cumprod(np.full(size + size // 8, factor, np.uint64))
                for factor in (self.BASE, pow(self.BASE, -1, 2**64))
            )
        self._sums = np.zeros(size + 1, np.uint64)
        np.cumsum(symbols * self._powers[:size], out=self._sums[1:])

    def between(
        self, starts: np.ndarray | slice, ends: np.ndarray | slice
    ) -> np.ndarray:
        """Return the hash of each slice. Equal slices have equal hashes regardless of position."""
        hashes = (self._sums[ends] - self._sums[starts]) * self._inverses[starts]
        hashes ^= hashes >> np.uint64(29)
        hashes *= np.uint64(self.BASE)
        return hashes
