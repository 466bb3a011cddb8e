"""Hashes and ragged arrays for the work inside one task.

A ragged array is a flat array of values with ``bounds``: row ``i`` owns ``values[bounds[i]:bounds[i + 1]]``.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values one to one, with the finalizer of SplitMix64."""
    values = values.view(np.uint64)
    mixed = values ^ (values >> 30)
    mixed *= 0xBF58476D1CE4E5B9
    mixed ^= mixed >> 27
    mixed *= 0x94D049BB133111EB
    mixed ^= mixed >> 31
    return mixed


def lengths_to_offsets(lengths) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """``start, start + 1, ...`` for each start and length, end to end."""
    bounds = lengths_to_offsets(lengths)
    return np.repeat(starts - bounds[:-1], lengths) + np.arange(bounds[-1])


def row_sums(values: np.ndarray, bounds: np.ndarray, dtype=np.int64) -> np.ndarray:
    sums = np.zeros(len(bounds) - 1, dtype)
    filled = np.flatnonzero(np.diff(bounds))
    sums[filled] = np.add.reduceat(values, bounds[filled], dtype=dtype)
    return sums


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Whether each value differs from the one before it."""
    differs = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=differs[1:])
    return differs


def run_offsets(values: np.ndarray) -> np.ndarray:
    """Bounds that make one row of each run of equal values."""
    return np.append(np.flatnonzero(run_start_mask(values)), len(values))


def to_list_array(values: np.ndarray, bounds: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)


def to_matrix(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """At least one list, all of the same length, as the rows of a matrix."""
    lists = lists.combine_chunks() if isinstance(lists, pa.ChunkedArray) else lists
    return lists.flatten().to_numpy().reshape(len(lists), -1)


def byte_windows(data: bytes, dtype: str) -> np.ndarray:
    """The eight bytes from each position on as one number, without copying."""
    return np.ndarray((len(data) - 7,), dtype, data, strides=(1,))


class SortedHashArray:
    """Values by 64-bit key, held in the order of the keys' hashes.

    Hashes are spread evenly, so their leading bits say almost exactly where each one lies.
    """

    def __init__(self, keys: np.ndarray, values: np.ndarray):
        hashes = mix64(keys)
        order = np.argsort(hashes)
        bits = max(len(keys).bit_length(), 16)
        self._shift = 64 - bits
        self._hashes = np.append(hashes[order], np.uint64(2**64 - 1))
        self._first = np.searchsorted(
            self._hashes, np.arange(1 << bits, dtype=np.uint64) << self._shift
        ).astype("i4")
        self._values = np.concatenate(
            [values[order], np.zeros((1, *values.shape[1:]), values.dtype)]
        )

    def look_up(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each key's value, zero if it is absent, and whether it was found."""
        hashes = mix64(keys)
        at = self._first.take((hashes >> self._shift).view(np.int64)).astype(np.int64)
        behind = np.flatnonzero(self._hashes.take(at) < hashes)
        while len(behind):
            at[behind] += 1
            behind = behind[self._hashes.take(at[behind]) < hashes[behind]]
        found = (self._hashes.take(at) == hashes) & (at < len(self._hashes) - 1)
        return self._values.take(np.where(found, at, -1), axis=0), found
