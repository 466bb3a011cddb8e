from __future__ import annotations

import os
import random
import string
import zlib
from collections import Counter
from pathlib import Path
from unittest.mock import Mock

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, normalizers, pre_tokenizers

from hearthmart.llm import queries, token_ids
from hearthmart.llm.packing import (
    BestFitPacker,
    PackingConfig,
    Piece,
    list_pieces,
    pack_documents,
)
from hearthmart.llm.token_ids import Encoder
from tests.compare import rows
from tests.llm.made_up import EDGE_CASE_TEXTS, create_documents_df, generate_prose


def piece(doc_id: int, length: int) -> Piece:
    return Piece(doc_id, length, 0, memoryview(bytes(4 * length)))


def encode_token_bytes(tokenizer: Tokenizer, text: str | None, *end_ids: int) -> bytes:
    return np.array(
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, *end_ids], "<u4"
    ).tobytes()


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(queries.get_tokenizer_path())


@pytest.mark.parametrize(
    ("name", "goes_by_words"),
    [("word_bpe_49k.json", True), ("byte_bpe_50k.json", False)],
)
def test_token_ids_match_full_text_tokenization(name, goes_by_words):
    tokenizer_json = Path(os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")
    rng = random.Random(1)
    fragments = [
        *" \n\t\xa0\x1c\x85\u2003\u0301\u0344İΣςßﬁ😀食가Åe7'!\0",
        "'s",
        "Word",
        "<|endoftext|>",
        "  ",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(fragments, k=40)) for _ in range(500)),
    ]
    encoder = Encoder(tokenizer_json)
    tokenizer = Tokenizer.from_str(tokenizer_json)
    assert encoder.goes_by_words == goes_by_words
    for batch in (texts[:300], texts[200:], texts[:1]):
        assert list(encoder.encode(pa.array(batch, pa.string()))) == [
            encode_token_bytes(tokenizer, text) for text in batch
        ]


def test_word_is_tokenized_once_regardless_of_case_or_punctuation(
    monkeypatch, tokenizer
):
    tokenizer_spy = Mock(wraps=tokenizer)
    monkeypatch.setattr(
        token_ids, "Tokenizer", Mock(from_str=lambda tokenizer_json: tokenizer_spy)
    )
    encoder = Encoder(tokenizer.to_str())
    tokenizer_spy.reset_mock()
    for text in (
        "Kalomi kalomi, (KALOMI) kalomi's Vedón",
        "kalomi! 7kalomi vedón-kalomi",
    ):
        assert list(encoder.encode(pa.array([text]))) == [
            encode_token_bytes(tokenizer, text)
        ]
    encode_inputs = " ".join(call.args[0] for call in tokenizer_spy.encode.mock_calls)
    assert sorted(encode_inputs.split()) == ["!", "'s", "(", ")", ",", "-", "7"]
    assert tokenizer_spy.model.tokenize.call_count == 2


def test_token_ids_are_exact_for_punctuation_combining_marks_and_added_tokens(
    monkeypatch, tokenizer
):
    monkeypatch.setattr(token_ids, "_WORDS_PER_GATHER", 50)
    monkeypatch.setattr(token_ids, "_REMEMBERED_BYTES", 1000)
    # Synthetic, deliberately garbled inputs.
    character_cases = [
        f"{c} Ab{c}Cd{c}{c}s e{c}'T '{c}e" for c in map(chr, range(0x600))
    ]
    combining_mark_cases = [
        " ".join(letter + chr(mark) for letter in string.ascii_letters)
        for mark in range(0x300, 0x370)
    ]
    other_cases = [
        "J\u05b0\u030c a<\u0338b",
        "A<|endoftext|>b.",
        "A<|ENDOFTEXT|>b.",
        "We'LL",
        "'",
        "s",
        "J",
        "\u030c",
    ]
    encoder = Encoder(tokenizer.to_str())
    for batch in (
        character_cases,
        combining_mark_cases,
        other_cases,
        character_cases,
        [None, ""],
        [],
    ):
        assert list(encoder.encode(pa.array(batch, pa.string()))) == [
            encode_token_bytes(tokenizer, text) for text in batch
        ]


@pytest.mark.parametrize(
    "change",
    [
        pytest.param(
            lambda tok: setattr(tok, "normalizer", normalizers.NFC()), id="keeps case"
        ),
        pytest.param(
            lambda tok: setattr(tok, "pre_tokenizer", pre_tokenizers.WhitespaceSplit()),
            id="keeps signs",
        ),
        pytest.param(lambda tok: tok.add_tokens(["lomi", "e.g."]), id="adds words"),
    ],
)
def test_encoder_respects_custom_tokenizer_preprocessing(tokenizer, change):
    custom_tokenizer = Tokenizer.from_str(tokenizer.to_str())
    text = "Kalomi, e.g. (kalomi) kalomi"
    change(custom_tokenizer)
    assert (
        list(Encoder(custom_tokenizer.to_str()).encode(pa.array([text])))
        == [encode_token_bytes(custom_tokenizer, text)]
        != [encode_token_bytes(tokenizer, text)]
    )


def test_packer_uses_best_fit_and_evicts_fullest_window():
    packer = BestFitPacker(PackingConfig(length=10, max_padding=10), most_windows=2)
    emitted = [
        window
        for n, length in enumerate([5, 7, 2, 6])
        for window in packer.place(piece(n, length))
    ]
    assert [
        [piece.doc_id for piece in window.pieces] for window in emitted + packer.windows
    ] == [[1, 2], [3], [0]]


@settings(deadline=None, database=None, derandomize=True)
@given(st.lists(st.integers(1, 50)), st.integers(1, 4), st.integers(0, 16))
def test_packer_bounds_open_windows_and_padding_without_losing_tokens(
    lengths, max_windows, max_padding
):
    packer, windows = (
        BestFitPacker(PackingConfig(length=16, max_padding=max_padding), max_windows),
        [],
    )
    for doc_id, length in enumerate(lengths):
        windows += packer.place(piece(doc_id, length))
        assert len(packer.windows) <= max_windows
    windows += packer.drain()
    assert all(
        sum(piece.length for piece in window.pieces) == 16 - window.free <= 16
        for window in windows
    )
    assert all(window.free <= max_padding for window in windows[:-1])
    packed_positions = sorted(
        (p.doc_id, p.start + n)
        for window in windows
        for p in window.pieces
        for n in range(p.length)
    )
    assert packed_positions == [
        (doc_id, n) for doc_id, length in enumerate(lengths) for n in range(length)
    ]


def test_packed_sequences_round_trip_every_row(spark, tokenizer):
    rng = random.Random(2)
    texts = dict(
        enumerate(
            [
                *EDGE_CASE_TEXTS,
                *(generate_prose(rng, rng.randrange(12)) for _ in range(150)),
            ]
        )
    ) | {None: "no id"}
    docs = [*texts.items(), (20, texts[20])]
    config = PackingConfig(length=64, end_id=7, open_windows=5, max_padding=2)
    sequences_df = pack_documents(
        create_documents_df(spark, docs), queries.get_tokenizer_path(), config
    )
    expected = {doc_id: encode_token_bytes(tokenizer, text, 7) for doc_id, text in docs}
    packed_positions = Counter()
    for row in list_pieces(sequences_df).collect():
        assert (
            row.token_ids
            == expected[row.doc_id][4 * row.start : 4 * (row.start + row.length)]
        )
        packed_positions.update((row.doc_id, row.start + n) for n in range(row.length))
    assert packed_positions == Counter(
        (doc_id, n) for doc_id, _ in docs for n in range(len(expected[doc_id]) // 4)
    )
    lengths = dict(rows(sequences_df, "sequence_id", "length(token_ids) DIV 4"))
    assert len(lengths) == sequences_df.count() and set(
        sorted(lengths.values())[1:]
    ) <= {62, 63, 64}


def test_empty_input_returns_no_sequences(spark):
    assert pack_documents(
        create_documents_df(spark, []), queries.get_tokenizer_path()
    ).isEmpty()


def test_sample_pieces_are_contiguous_with_little_padding(spark, small_dir, tokenizer):
    texts = rows(queries.read_table(spark, small_dir, "documents"), "doc_id", "text")
    expected = {
        doc_id: encode_token_bytes(tokenizer, text, 1) for doc_id, text in texts
    }
    sequence_lengths = Counter()
    for row in queries.packed_pieces(spark, small_dir).orderBy("offset").collect():
        token_bytes = expected[row.doc_id]
        assert (row.ids_crc32, 4 * row.doc_tokens) == (
            zlib.crc32(token_bytes[4 * row.start :][: 4 * row.length]),
            len(token_bytes),
        )
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    assert max(sequence_lengths.values()) == 2048
    assert (
        sequence_lengths.total()
        == sum(map(len, expected.values())) / 4
        > 0.98 * 2048 * len(sequence_lengths)
    )
