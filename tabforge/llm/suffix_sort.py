"""Sort selected suffixes with mergesort, using prefix hashes for comparisons.

Polynomial prefix hashes allow any two substrings to be compared in constant time. A binary search
then finds the longest common prefix (LCP) of two suffixes, and the next byte determines their
order. Because hashes can collide, the final order is verified against the raw bytes, and the sort
is retried with another base if verification fails.
"""

from dataclasses import dataclass

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from tabforge.errors import TabforgeError

MODULUS = 2**31 - 1
MAX_ATTEMPTS = 64

# Prefix sums of byte * power are not reduced by the modulus, and fit in 63 bits up to this length.
MAX_BYTES = 1 << 24


@dataclass(frozen=True)
class Suffixes:
    """Suffixes of ``data`` truncated to ``lengths``, with ascending bucket ids in ``buckets``."""

    data: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    buckets: np.ndarray

    def sort(self, modulus: int = MODULUS) -> tuple[np.ndarray, np.ndarray]:
        """Return the suffix array of each bucket and each entry's LCP length, in bytes, with the
        previous entry (-1 for the first in a bucket). The sort is stable.
        """
        if len(self.data) > MAX_BYTES:
            raise ValueError(
                f"cannot sort the suffixes of more than {MAX_BYTES:,} bytes at once"
            )
        for base in (
            np.random.default_rng(0).integers(2, modulus, MAX_ATTEMPTS).tolist()
        ):
            comparer = _HashComparer(self, base, modulus)
            order = _mergesort(self.buckets, comparer)
            non_first = 1 + np.flatnonzero(np.diff(self.buckets) == 0)
            lcp = np.full(len(order), -1)
            lcp[non_first] = comparer.common_extension(
                order[non_first - 1], order[non_first]
            )
            if self._holds(order[non_first - 1], order[non_first], lcp[non_first]):
                return order, lcp
        raise TabforgeError(
            f"suffix hashes collided under {MAX_ATTEMPTS} bases in a row"
        )

    def byte_after(self, suffixes: np.ndarray, n_bytes: np.ndarray) -> np.ndarray:
        """Return the byte at offset ``n_bytes`` in each suffix, or -1 if that is past its end."""
        next_bytes = self.data.take(
            self.starts[suffixes] + n_bytes, mode="clip"
        ).astype(np.int16)
        return np.where(n_bytes < self.lengths[suffixes], next_bytes, -1)

    def _holds(self, left: np.ndarray, right: np.ndarray, lcp: np.ndarray) -> bool:
        """Check that adjacent suffixes share ``lcp`` bytes and are ordered by the next byte."""
        width = int(lcp.max(initial=1))
        windows = sliding_window_view(np.pad(self.data, (0, width)), width)
        mismatches = windows[self.starts[left]] != windows[self.starts[right]]
        left_byte = self.byte_after(left, lcp)
        right_byte = self.byte_after(right, lcp)
        is_sorted = (left_byte < right_byte) | (
            (left_byte == right_byte) & (left < right)
        )
        return (
            is_sorted.all()
            and not (mismatches & (np.arange(width) < lcp[:, None])).any()
        )


class _HashComparer:
    """Vectorized suffix comparator that takes a logarithmic number of steps per pair."""

    def __init__(self, suffixes: Suffixes, base: int, modulus: int) -> None:
        powers = np.ones(1, np.int64)
        while len(powers) <= len(suffixes.data):
            next_powers = powers[: len(suffixes.data) + 1 - len(powers)] * pow(
                base, len(powers), modulus
            )
            powers = np.concatenate([powers, next_powers % modulus])
        self._suffixes, self._modulus = suffixes, modulus
        self._sums = np.zeros(len(powers), np.int64)
        np.cumsum(suffixes.data * powers[:-1], out=self._sums[1:])
        self._scales = powers[suffixes.starts]

    def common_extension(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the length of the longest prefix with matching hashes for each suffix pair."""
        sums = self._sums
        modulus = self._modulus
        suffixes = self._suffixes
        left_start = suffixes.starts[left]
        right_start = suffixes.starts[right]
        left_scale = self._scales[left]
        right_scale = self._scales[right]
        low = np.zeros(len(left), np.int64)
        high = np.minimum(suffixes.lengths[left], suffixes.lengths[right])
        while (low < high).any():
            mid = (low + high + 1) // 2
            left_hash = (
                (sums[left_start + mid] - sums[left_start]) % modulus * right_scale
            )
            right_hash = (
                (sums[right_start + mid] - sums[right_start]) % modulus * left_scale
            )
            hashes_match = (left_hash - right_hash) % modulus == 0
            low = np.where(hashes_match, mid, low)
            high = np.where(hashes_match, high, mid - 1)
        return low

    def precedes(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return whether each ``left`` suffix sorts strictly before its ``right`` counterpart."""
        lcp = self.common_extension(left, right)
        return self._suffixes.byte_after(left, lcp) < self._suffixes.byte_after(
            right, lcp
        )


def _mergesort(buckets: np.ndarray, comparer: _HashComparer) -> np.ndarray:
    """Sort all buckets at once with a bottom-up mergesort.

    Each merge binary-searches the left run for the insertion point of every suffix in the right
    run, so all comparisons within a step are independent.
    """
    positions = order = np.arange(len(buckets))
    bucket_offsets = positions - np.searchsorted(buckets, buckets)
    width = 1
    while width <= bucket_offsets.max(initial=0):
        right_positions = np.flatnonzero(bucket_offsets & width)
        high = right_positions - bucket_offsets[right_positions] % width
        low = high - width
        while len(active := np.flatnonzero(low < high)):
            mid = (low[active] + high[active]) // 2
            precedes_mid = comparer.precedes(order[right_positions[active]], order[mid])
            high[active[precedes_mid]] = mid[precedes_mid]
            low[active[~precedes_mid]] = mid[~precedes_mid] + 1
        sort_keys = 2 * positions + 1
        sort_keys[right_positions] = 2 * low
        order = order[np.argsort(sort_keys, kind="stable")]
        width *= 2
    return order
