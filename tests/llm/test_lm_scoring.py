from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from hearthmart.llm import queries
from hearthmart.llm.arrays import lengths_to_offsets
from hearthmart.llm.gru import Architecture, Network
from hearthmart.llm.lm_scoring import (
    TrainingConfig,
    _tokens,
    score_documents,
    train_language_model,
)
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_prose,
    split_words,
)

TINY = Architecture(embedding=3, hidden=4, classes=3, class_size=2)
END = 4
SHARDED_TRAINING = TrainingConfig(
    Architecture(8, 12, 16, 16), shard_tokens=4000, growth=2
)


@pytest.fixture
def network():
    num_weights = len(Network.untrained(TINY, END, np.ones(6), seed=0).weights)
    return Network(TINY, END, np.random.default_rng(1).normal(0, 0.7, num_weights))


def log_likelihood(network: Network, sequence: np.ndarray) -> float:
    """Compute the reference log-likelihood by applying the GRU equations one symbol at a time."""
    layers = TINY.layers(network.weights)
    state = np.zeros(TINY.hidden)
    total = 0.0
    for prev_symbol, symbol in zip([END, *sequence], sequence):
        input_proj = np.split(layers.inward @ [*layers.embedding[prev_symbol], 1], 3)
        hidden_proj = np.split(layers.recurrent @ state, 3)
        reset, update = (
            1 / (1 + np.exp(-input_proj[gate] - hidden_proj[gate])) for gate in (0, 1)
        )
        state = update * state + (1 - update) * np.tanh(
            input_proj[2] + reset * hidden_proj[2]
        )
        for weights, target in (
            (layers.classes, symbol // 2),
            (layers.members[symbol // 2], symbol % 2),
        ):
            exp_logits = np.exp(weights @ [*state, 1])
            total += math.log(exp_logits[target] / exp_logits.sum())
    return total


def test_hidden_state_persists_across_windows_and_resets_between_texts(network):
    rng = np.random.default_rng(2)
    sequences = [
        np.append(rng.choice([0, 1, 2, 3, 5], length), END)
        for length in (3, 0, 5000, 17, 1500, 1)
    ]
    actual = network.log_likelihoods(
        np.concatenate(sequences), lengths_to_offsets([*map(len, sequences)])
    )
    assert actual == pytest.approx(
        [log_likelihood(network, sequence) for sequence in sequences], rel=1e-9
    )


def test_gradients_match_finite_differences(network):
    rng = np.random.default_rng(3)
    symbols = rng.integers(0, 6, (8, 5))
    state = rng.normal(0, 0.5, (TINY.hidden, 5))

    def compute_loss(delta: np.ndarray) -> float:
        return Network(TINY, END, network.weights + delta).gradient(
            symbols[:-1], symbols[1:], state
        )[0]

    numerical_grad = [
        (compute_loss(step) - compute_loss(-step)) / 2e-6
        for step in 1e-6 * np.eye(len(network.weights))
    ]
    assert network.gradient(symbols[:-1], symbols[1:], state)[1] == pytest.approx(
        numerical_grad, abs=1e-6
    )


def test_training_learns_to_recall_an_earlier_symbol():
    stream = np.concatenate(
        [
            [first, 2, 2, 3, first, END]
            for first in np.random.default_rng(4).integers(0, 2, 4000)
        ]
    )
    network = Network.untrained(TINY._replace(hidden=12), END, np.ones(6), seed=0)
    for _ in range(3):
        network = network.trained(stream, window=16, learning_rate=0.03)
    sequences = np.array([1, 2, 2, 3, 1, END, 1, 2, 2, 3, 0, END])
    match_prob, mismatch_prob = np.exp(
        network.log_likelihoods(sequences, lengths_to_offsets([6, 6]))
    )
    assert match_prob > 0.4 and mismatch_prob < 0.05


@pytest.fixture(scope="module")
def corpus():
    rng = random.Random(5)
    return [
        *enumerate([*(generate_prose(rng, 12) for _ in range(200)), *EDGE_CASE_TEXTS]),
        (None, "no id"),
        (None, "no id"),
    ]


@pytest.fixture(scope="module")
def model(spark, corpus):
    return train_language_model(create_documents_df(spark, corpus), SHARDED_TRAINING)


@pytest.mark.parametrize("broadcast_numbers", [10**6, 60])
def test_unigram_baseline_uses_exact_counts(spark, corpus, model, broadcast_numbers):
    counts = Counter(
        token for _, text in corpus for token in [*split_words(text, lower=True), None]
    )
    texts = [*EDGE_CASE_TEXTS, "THE unseen Ka.", generate_prose(random.Random(6), 20)]
    scored_rows = score_documents(
        create_documents_df(spark, [*enumerate(texts)] * 2), model, broadcast_numbers
    ).collect()
    assert len(scored_rows) == 2 * len(texts)
    for row in scored_rows:
        token_freqs = [
            counts[token]
            for token in [*split_words(texts[row.doc_id], lower=True), None]
        ]
        base_score = sum(
            math.log10((count + 0.1) / (counts.total() + 0.1 * (len(counts) + 1)))
            for count in token_freqs
        )
        assert row[1:5] == (
            len(token_freqs),
            sum(map(bool, token_freqs)),
            counts.total(),
            pytest.approx(base_score, rel=1e-10),
        )
        assert -math.inf < row.score < 0


def test_averaged_model_is_sensitive_to_word_order(spark, model):
    words = generate_prose(random.Random(7), 30).split()
    docs_df = create_documents_df(
        spark, [(0, " ".join(words)), (1, " ".join(words[::-1]))]
    )
    original_row, reversed_row = (
        score_documents(docs_df, model).orderBy("doc_id").collect()
    )
    assert (
        original_row.score > 0.8 * original_row.base_score
        and reversed_row.score < reversed_row.base_score
    )


def encode_words(model, words: list[str]) -> list[int]:
    return model.symbols.of(_tokens(pa.record_batch({"text": [" ".join(words)]}))[0])[
        :-1
    ].tolist()


def test_duplicate_texts_do_not_evict_common_words_from_vocabulary(
    spark, corpus, model
):
    counts = Counter(
        word for _, text in corpus for word in split_words(text, lower=True)
    )
    common_words = [word for word, _ in counts.most_common(100)]
    # Synthetic boilerplate.
    duplicates = [(None, " ".join(f"boiler{n}plate" for n in range(150)))] * 60
    model_with_duplicates = train_language_model(
        create_documents_df(spark, corpus + duplicates), SHARDED_TRAINING
    )
    assert len(set(encode_words(model_with_duplicates, common_words))) == len(
        common_words
    )
    assert model_with_duplicates.tokens == model.tokens + 60 * 151


def test_oov_words_with_same_shape_are_bucketed_by_frequency(corpus, model):
    counts = Counter(
        word for _, text in corpus for word in split_words(text, lower=True)
    )
    symbols = encode_words(model, [*counts])
    assert len(
        {
            (symbol, count.bit_length())
            for symbol, count in zip(symbols, counts.values())
        }
    ) == len(set(symbols))
    expected_mass = np.bincount(symbols, [count + 0.1 for count in counts.values()])
    assert model.symbols.mass[symbols] == pytest.approx(
        expected_mass[symbols], abs=0.11
    )


def test_training_does_not_depend_on_partitioning(spark, corpus, model):
    retrained_model = train_language_model(
        create_documents_df(spark, corpus[::-1], partitions=7), SHARDED_TRAINING
    )
    assert retrained_model.network.weights == pytest.approx(
        model.network.weights, abs=1e-5
    )


def test_handles_empty_training_set_and_empty_input(spark, model):
    empty_df = create_documents_df(spark, [])
    assert score_documents(empty_df, model).isEmpty()
    scored_df = score_documents(
        create_documents_df(spark, [(1, "a b")]), train_language_model(empty_df)
    )
    (row,) = scored_df.collect()
    assert row[1:5] == (3, 0, 0, pytest.approx(0)) and row.score < 0


def test_model_outperforms_baseline_on_held_out_sample_documents(spark, medium_dir):
    held_out_df = queries.document_likelihoods(spark, medium_dir).filter("held_out")
    count, win_rate = held_out_df.selectExpr(
        "count(*)", "avg(int(score > base_score))"
    ).first()
    assert count > 50 and win_rate > 0.9
