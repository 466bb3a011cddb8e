"""Compute word hashes, word shapes and shingles for a batch of texts.

A word is a sequence of characters delimited by ASCII whitespace. Words are compared by hash.
"""

from __future__ import annotations

import string
from collections.abc import Sequence
from functools import cached_property
from itertools import pairwise

import numpy as np

from hearthmart.llm.arrays import (
    lengths_to_offsets,
    byte_windows,
    mix64,
    concat_ranges,
    row_sums,
    run_start_mask,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Shape IDs are in the range [1, SHAPES). ID 0 is reserved for the end-of-text marker.
SHAPES = 128
END = 0

_BYTE_PREFIX_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_HASH_MULTIPLIER = 0x9E3779B97F4A7C15


def _build_byte_class_table(*punctuation_groups: str) -> np.ndarray:
    """Map each byte to a class ID: non-ASCII, lowercase, uppercase, digit, one per punctuation group, or other."""
    groups = (
        string.ascii_lowercase,
        string.ascii_uppercase,
        string.digits,
        *punctuation_groups,
    )
    byte_classes = np.zeros(256, np.uint8)
    byte_classes[:128] = len(groups) + 1
    for class_id, group in enumerate(groups, start=1):
        byte_classes[list(group.encode())] = class_id
    return byte_classes


_KIND_OF_FIRST = _build_byte_class_table()
_KIND_OF_LAST = _build_byte_class_table(".", ",;:", "!?")


class Words:
    """The words of UTF-8 ``texts`` as ragged arrays, one row per text."""

    def __init__(self, texts: Sequence[bytes], lower: bool = False):
        data = b" ".join([b"", *texts, b" " * 8])
        self._data = data.lower() if lower else data
        self._bytes = np.frombuffer(self._data, np.uint8)
        is_space = (self._bytes == 32) | (self._bytes - 9 < 5)
        boundaries = np.flatnonzero(is_space[1:] != is_space[:-1])
        self._starts = boundaries[::2] + 1
        self._lengths = boundaries[1::2] - boundaries[::2]
        self.bounds = np.searchsorted(
            self._starts, lengths_to_offsets([len(text) + 1 for text in texts])
        )
        self.counts = np.diff(self.bounds)

    def _eight_bytes(self, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Hash up to eight bytes at each start offset together with the word's remaining length."""
        chunks = byte_windows(self._data, "<u8")[starts] & _BYTE_PREFIX_MASKS.take(
            lengths, mode="clip"
        )
        return mix64(mix64(chunks) + lengths.view(np.uint64))

    @cached_property
    def hashes(self) -> np.ndarray:
        hashes = self._eight_bytes(self._starts, self._lengths)
        long_word_indices = np.flatnonzero(self._lengths > 8)
        extra_chunk_counts = (self._lengths[long_word_indices] - 1) >> 3
        word_indices = np.repeat(long_word_indices, extra_chunk_counts)
        byte_offsets = 8 * concat_ranges(1, extra_chunk_counts)
        np.add.at(
            hashes,
            word_indices,
            self._eight_bytes(
                self._starts[word_indices] + byte_offsets,
                self._lengths[word_indices] - byte_offsets,
            )
            * _HASH_MULTIPLIER,
        )
        return hashes

    @cached_property
    def shapes(self) -> np.ndarray:
        """Shape IDs used as a fallback for rare words, combining first and last byte classes with a length bucket."""
        first_class = _KIND_OF_FIRST.take(self._bytes.take(self._starts))
        last_class = _KIND_OF_LAST.take(
            self._bytes.take(self._starts + self._lengths - 1)
        )
        return (
            1
            + (first_class * 8 + last_class) * 3
            + (self._lengths > 3)
            + (self._lengths > 15)
        )

    def with_ends(self, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Append ``END`` to each text's per-word ``values``, and return them with the updated offsets."""
        return np.insert(values, self.bounds[1:], END), lengths_to_offsets(
            self.counts + 1
        )

    def windows(self, size: int, counts: np.ndarray) -> np.ndarray:
        """Hash the first ``counts`` sliding windows of ``size`` words in each text, truncated at the end of the text."""
        padded = np.insert(self.hashes, np.repeat(self.bounds[1:], size), 0)
        window_hashes = padded[: len(padded) - size + 1].copy()
        for offset in range(1, size):
            window_hashes *= _HASH_MULTIPLIER
            window_hashes ^= window_hashes >> 32
            window_hashes += padded[offset : offset + len(window_hashes)]
        return mix64(
            window_hashes.take(
                concat_ranges(lengths_to_offsets(self.counts + size)[:-1], counts)
            )
        )

    def shingle_sets(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's distinct shingle hashes and their row offsets.

        A non-empty text with fewer than ``size`` words produces a single shingle.
        """
        counts = np.maximum(self.counts - size + 1, np.minimum(self.counts, 1))
        shingles = self.windows(size, counts)
        offsets = lengths_to_offsets(counts)
        for start, stop in pairwise(offsets.tolist()):
            shingles[start:stop].sort()
        is_first_occurrence = run_start_mask(shingles)
        is_first_occurrence[offsets[:-1][counts > 0]] = True
        return shingles[is_first_occurrence], lengths_to_offsets(
            row_sums(is_first_occurrence, offsets)
        )
