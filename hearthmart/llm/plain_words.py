"""Fast path for tokenizers with CLIP-style preprocessing, which lowercases text and splits it into runs of letters.

For these tokenizers, ``Word``, ``word,`` and ``(word)`` contain the same word. Preprocessing also costs more than
the model itself, and has no effect on a plain word: a single run of lowercase letters.
"""

from __future__ import annotations

import json

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from hearthmart.llm.arrays import lengths_to_offsets

_PRE_TOKENIZER_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_PRE_TOKENIZERS = [
    {
        "type": "Split",
        "pattern": {"Regex": _PRE_TOKENIZER_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]

# The UTF-8 lead byte of every combining mark is at least this value.
_FIRST_COMBINING_BYTE = 0xCC
# Latin, Greek and Cyrillic are below this code point, and no two of their letters compose into a third.
_ALPHABETS_END = 0x530


def has_plain_words(tokenizer_json: str) -> bool:
    """Check that the tokenizer's preprocessing exactly matches CLIP's and all added tokens start with ``<|``."""
    config = json.loads(tokenizer_json)
    return (
        config.get("normalizer") == {"type": "Sequence", "normalizers": _NORMALIZERS}
        and config.get("pre_tokenizer")
        == {"type": "Sequence", "pretokenizers": _PRE_TOKENIZERS}
        and all(
            token["content"].startswith("<|")
            for token in config.get("added_tokens", [])
        )
    )


def normalize_plain_words(texts: pa.Array) -> pa.Array:
    """Lowercase A-Z and insert spaces between these letters and ASCII punctuation or digits, preserving token IDs.

    An apostrophe stays attached to the next letter, as in ``'s``. Case is preserved before a possible combining mark,
    because some marks only compose with the lowercase letter. Texts that may contain an added token are unchanged.
    """
    utf8 = texts.cast(pa.binary()).to_pylist()
    data = np.frombuffer(bytearray().join(utf8), np.uint8)
    offsets = lengths_to_offsets([len(text) for text in utf8])
    uppercase_indices = np.flatnonzero(data[:-1] - ord("A") < 26)
    data[uppercase_indices[data[uppercase_indices + 1] < _FIRST_COMBINING_BYTE]] |= 32
    is_letter = data - ord("a") < 26
    is_punct_or_digit = (data - ord("!") < 94) & ((data | 32) - ord("a") >= 26)
    splits = 1 + np.flatnonzero(
        (is_letter[:-1] & is_punct_or_digit[1:])
        | (is_punct_or_digit[:-1] & is_letter[1:])
    )
    splits = splits[data[splits - 1] != ord("'")]
    buffers = map(
        pa.py_buffer,
        (offsets + np.searchsorted(splits, offsets), np.insert(data, splits, ord(" "))),
    )
    normalized = pa.LargeStringArray.from_buffers(len(texts), *buffers).cast(texts.type)
    return pc.if_else(pc.match_substring_regex(texts, r"<\|"), texts, normalized)


class PlainWordEncoder:
    """Encodes plain words by passing their byte-level form directly to the tokenizer's model."""

    def __init__(self, tokenizer: Tokenizer):
        letters = filter(str.isalpha, map(chr, range(_ALPHABETS_END)))
        letters = "".join(
            letter
            for letter in letters
            if tokenizer.normalizer.normalize_str(letter) == letter
        )
        self._pattern = f"^[{letters}]+$"
        self._spelling = {
            ord(letter): tokenizer.pre_tokenizer.pre_tokenize_str(letter)[0][0]
            for letter in letters
        }
        self._model = tokenizer.model

    def among(self, words: pa.Array) -> np.ndarray:
        """Return a boolean mask marking which ``words`` are plain."""
        return pc.match_substring_regex(words, self._pattern).to_numpy(False)

    def ids(self, word: str) -> list[int]:
        return [
            token.id
            for token in self._model.tokenize(
                word if word.isascii() else word.translate(self._spelling)
            )
        ]
