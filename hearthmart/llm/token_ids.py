"""Encode batches of texts as token IDs using a tokenizer file from the ``tokenizers`` library."""

from __future__ import annotations

from array import array
from collections.abc import Iterator
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from hearthmart.llm.arrays import lengths_to_offsets, to_list_array, run_offsets
from hearthmart.llm.plain_words import (
    PlainWordEncoder,
    normalize_plain_words,
    has_plain_words,
)

ID_TYPE = np.dtype("<u4")

_CHARACTERS_PER_CALL = 4096
_WORDS_PER_GATHER = 1 << 16
_REMEMBERED_BYTES = 14 << 20
_WHITESPACE_PROBE_TEXT = " It's a  test,\tof\nwhite \r\n space: 12 34\x0b\x0c?! "


class Encoder:
    """Batch encoder that exactly matches ``Tokenizer.encode(text, add_special_tokens=False)``, without truncation.

    If the tokenizer discards whitespace, texts are encoded word by word and each distinct word in a batch
    is tokenized only once. Words from the first batches are cached, up to a size limit, for later batches.
    If it also ignores case and splits on punctuation, a word's IDs are reused regardless of case or
    adjacent punctuation.
    """

    def __init__(self, tokenizer_json: str):
        supports_plain_words = has_plain_words(tokenizer_json)
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._plain_words = (
            PlainWordEncoder(self._tokenizer) if supports_plain_words else None
        )
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self.goes_by_words = self._ids(_WHITESPACE_PROBE_TEXT) == [
            token
            for word in _WHITESPACE_PROBE_TEXT.split()
            for token in self._ids(word)
        ]
        self._known_words = pa.array([], pa.string())
        self._known_ids = self._tokenize(self._known_words)

    def _ids(self, text: str) -> list[int]:
        return self._tokenizer.encode(text, add_special_tokens=False).ids

    def _tokenize(self, words: pa.Array) -> pa.ListArray:
        """Tokenize words in chunks, using character offsets to map each token back to its word."""
        word_offsets = lengths_to_offsets(pc.utf8_length(words).to_numpy() + 1)
        chunk_offsets = run_offsets(word_offsets[:-1] // _CHARACTERS_PER_CALL)
        ids = [np.empty(0, ID_TYPE)]
        token_counts = np.zeros(len(words), np.int64)
        for chunk_start, chunk_stop in pairwise(chunk_offsets.tolist()):
            encoding = self._tokenizer.encode(
                " ".join(words[chunk_start:chunk_stop].to_numpy(False)),
                add_special_tokens=False,
            )
            token_offsets = (
                np.array([start for start, _ in encoding.offsets], np.int64)
                + word_offsets[chunk_start]
            )
            token_counts[chunk_start:chunk_stop] = np.diff(
                np.searchsorted(
                    token_offsets, word_offsets[chunk_start : chunk_stop + 1]
                )
            )
            ids.append(np.array(encoding.ids, ID_TYPE))
        return to_list_array(np.concatenate(ids), lengths_to_offsets(token_counts))

    def _tokenize_plain(self, words: pa.Array) -> pa.ListArray:
        ids, offsets = array("I"), array("i", [0])
        for word in words.to_numpy(False):
            ids.fromlist(self._plain_words.ids(word))
            offsets.append(len(ids))
        return to_list_array(np.asarray(ids, ID_TYPE), np.asarray(offsets))

    def _ids_of_words(self, words: pa.Array) -> pa.ListArray:
        """Return token IDs for the batch's distinct ``words``, tokenizing only cache misses.

        The lookup builds its hash table from ``words``, which is smaller than the cache.
        """
        batch_indices = pc.index_in(self._known_words, words).fill_null(-1).to_numpy()
        cache_indices = np.full(len(words), -1)
        cache_indices[batch_indices[batch_indices >= 0]] = np.flatnonzero(
            batch_indices >= 0
        )
        misses = np.flatnonzero(cache_indices < 0)
        is_plain = (
            self._plain_words.among(words.take(misses))
            if self._plain_words
            else np.zeros(len(misses), bool)
        )
        plain_misses = misses[is_plain]
        other_misses = misses[~is_plain]
        misses = np.concatenate([plain_misses, other_misses])
        cache_indices[misses] = len(self._known_words) + np.arange(len(misses))
        new_ids = self._tokenize_plain(words.take(plain_misses)), self._tokenize(
            words.take(other_misses)
        )
        ids = pa.concat_arrays([self._known_ids, *new_ids])
        if self._known_words.nbytes + self._known_ids.nbytes < _REMEMBERED_BYTES:
            self._known_words = pa.concat_arrays(
                [self._known_words, words.take(misses).cast(pa.string())]
            )
            self._known_ids = ids
        return ids.take(cache_indices)

    def encode(self, texts: pa.Array) -> Iterator[bytes]:
        """Encode each text as token IDs packed as little-endian uint32 values. Nulls are treated as empty strings."""
        texts = texts.fill_null("")
        if not self.goes_by_words:
            return (
                np.array(self._ids(text.as_py()), ID_TYPE).tobytes() for text in texts
            )
        word_lists = pc.ascii_split_whitespace(
            normalize_plain_words(texts) if self._plain_words else texts
        )
        words = word_lists.flatten().dictionary_encode()
        offsets = lengths_to_offsets(word_lists.value_lengths().to_numpy())
        return _gather_token_ids(
            self._ids_of_words(words.dictionary), words.indices, offsets
        )


def _gather_token_ids(
    ids_by_word: pa.ListArray, word_indices: pa.Array, offsets: np.ndarray
) -> Iterator[bytes]:
    """Yield the concatenated token IDs for each row of the ragged array ``word_indices``, gathering rows in chunks."""
    for chunk_start, chunk_stop in pairwise(
        run_offsets(offsets[:-1] // _WORDS_PER_GATHER).tolist()
    ):
        gathered = ids_by_word.take(
            word_indices[offsets[chunk_start] : offsets[chunk_stop]]
        )
        ids, id_offsets = (
            gathered.values.to_numpy(),
            gathered.offsets.to_numpy()[
                offsets[chunk_start : chunk_stop + 1] - offsets[chunk_start]
            ],
        )
        yield from (
            ids[start:end].tobytes() for start, end in pairwise(id_offsets.tolist())
        )


@lru_cache(maxsize=1)
def encoder_for(tokenizer_json: str) -> Encoder:
    """Return the encoder for a tokenizer definition, cached per Python worker."""
    return Encoder(tokenizer_json)
