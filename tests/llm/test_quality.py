"""The low-quality text in these tests is synthetic."""

from __future__ import annotations

import math
import random
import re
import string
from collections import Counter, defaultdict
from itertools import pairwise

import numpy as np
import pytest

from hearthmart.llm import queries
from hearthmart.llm.kneser_ney import (
    ALPHABET_SIZE,
    FALLBACK_DISCOUNTS,
    train_kneser_ney,
    assign_folds,
)
from hearthmart.llm.quality import (
    COUNT_COLUMNS,
    drop_low_quality,
    evaluate_quality,
    compute_quality_metrics,
)
from hearthmart.llm.words import SHAPES, Words
from tests.compare import assert_same_rows, rows
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_prose,
    split_words,
)


class KneserNey:
    """Reference Kneser-Ney trigram model using the textbook recursion."""

    def __init__(self, sequences: list[list[int]]):
        raw_counts = Counter(
            ngram[i:]
            for sequence in sequences
            for ngram in self.trigrams(sequence)
            for i in range(3)
        )
        continuation_counts = Counter(ngram[1:] for ngram in raw_counts)
        counts = {
            ngram: (
                raw_counts[ngram]
                if len(ngram) == 3 or ngram[0] == "start"
                else continuation_counts[ngram]
            )
            for ngram in raw_counts
        }
        self.after, self.discounts = defaultdict(dict), {}
        for ngram, count in counts.items():
            self.after[ngram[:-1]][ngram[-1]] = count
        for context_length in range(3):
            n = Counter(
                count
                for ngram, count in counts.items()
                if len(ngram) == context_length + 1
            )
            estimates = [
                n[1]
                and n[k]
                and k - (k + 1) * n[1] / (n[1] + 2 * n[2]) * n[k + 1] / n[k]
                for k in (1, 2, 3)
            ]
            all_valid = all(0 < discount < k for k, discount in enumerate(estimates, 1))
            self.discounts[context_length] = [
                0,
                *(estimates if all_valid else FALLBACK_DISCOUNTS),
            ]

    @staticmethod
    def trigrams(sequence: list[int]):
        return zip(["start", "start", *sequence], ["start", *sequence], sequence)

    def probability(self, ngram: tuple) -> float:
        backoff_prob = (
            self.probability(ngram[1:]) if len(ngram) > 1 else 1 / ALPHABET_SIZE
        )
        counts = self.after[ngram[:-1]]
        discounts = self.discounts[len(ngram) - 1]
        backoff_mass = sum(discounts[min(count, 3)] for count in counts.values())
        ngram_count = counts.get(ngram[-1], 0)
        return (
            (ngram_count - discounts[min(ngram_count, 3)] + backoff_mass * backoff_prob)
            / sum(counts.values())
            if counts
            else backoff_prob
        )

    def log_perplexity(self, sequence: list[int]) -> float:
        return -sum(
            math.log(self.probability(ngram)) for ngram in self.trigrams(sequence)
        ) / len(sequence)


def counts_of(text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    num_repeated = len(
        {
            start + i
            for start, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for i in range(8)
        }
    )
    counts = (
        len(words),
        len("".join(words)),
        len(re.findall("[#*$%&|<>]", text or "")),
        len(lines) - len(set(lines)),
    )
    return (
        *counts,
        num_repeated,
        len(words) < 20 or 100 * num_repeated > 30 * len(words),
    )


def test_perplexities_match_reference_model(spark):
    rng, languages = random.Random(1), ["aa", None]
    texts = {
        lang: [generate_prose(rng, 8) for _ in range(120)] + ["", "Unseen 42 ÖÖ !?"]
        for lang in languages
    }
    training_rows = [
        (None, text, lang) for lang in languages for text in texts[lang][10:-1]
    ]
    model = train_kneser_ney(
        create_documents_df(spark, training_rows), min_word_share=0.001
    )
    expected = []
    for lang_index, lang in enumerate(languages):
        words = Words([text.encode() for text in texts[lang]])
        symbols, offsets = model.vocabulary.value.symbols(
            words, np.full(len(texts[lang]), lang_index)
        )
        encoded_docs = list(
            zip(
                (symbols[start:stop].tolist() for start, stop in pairwise(offsets)),
                assign_folds(words),
            )
        )
        ref_models = [
            KneserNey([seq for seq, fold in encoded_docs[10:-1] if fold == train_fold])
            for train_fold in (0, 1)
        ]
        assert any(
            ref_model.discounts[2][1:] != [*FALLBACK_DISCOUNTS]
            for ref_model in ref_models
        )
        assert sum(
            ref_models[0].probability((*encoded_docs[0][0][:2], symbol))
            for symbol in range(ALPHABET_SIZE)
        ) == pytest.approx(1)
        expected += [
            (doc_id, lang, ref_models[1 - fold].log_perplexity(seq))
            for doc_id, (seq, fold) in enumerate(encoded_docs)
        ]
    docs_df = create_documents_df(
        spark,
        [
            (doc_id, text, lang)
            for lang in languages
            for doc_id, text in enumerate(texts[lang])
        ],
    )
    for broadcast_limit in (10**6, 200):
        assert_same_rows(
            rows(
                compute_quality_metrics(docs_df, model, broadcast_limit),
                "doc_id",
                "lang",
                "log_perplexity",
            ),
            expected,
        )


def test_rare_words_are_scored_by_out_of_fold_frequency_within_shape(spark):
    def surprisal(word: str, word_counts: Counter) -> float:
        return -math.log(
            (word_counts[word] + 0.1)
            / (word_counts.total() + 0.1 * (len(word_counts) + 1))
        )

    def mean_surprisal(word_counts: Counter) -> float:
        return sum(
            count / word_counts.total() * surprisal(word, word_counts)
            for word, count in word_counts.items()
        )

    rng, languages = random.Random(4), ["aa", None]
    texts = {
        lang: [generate_prose(rng, 8) for _ in range(60)] + ["", "Unseen 42 ÖÖ !?"]
        for lang in languages
    }
    docs_df = create_documents_df(
        spark,
        [
            (doc_id, text, lang)
            for lang in languages
            for doc_id, text in enumerate(texts[lang])
        ],
    )
    model = train_kneser_ney(docs_df, min_word_share=0.01)
    expected = []
    for lang_index, lang in enumerate(languages):
        words = Words([text.encode() for text in texts[lang]])
        symbols, offsets = model.vocabulary.value.symbols(
            words, np.full(len(texts[lang]), lang_index)
        )
        tokenized_docs = [
            [*zip(text.split(), symbols[start:])]
            for text, start in zip(texts[lang], offsets)
        ]
        counts = defaultdict(Counter)
        for tokens, fold in zip(tokenized_docs, assign_folds(words)):
            for word, symbol in tokens:
                counts[fold, symbol][word] += 1
        for doc_id, (tokens, fold) in enumerate(
            zip(tokenized_docs, assign_folds(words))
        ):
            rare_words = [
                (word, counts[1 - fold, symbol])
                for word, symbol in tokens
                if symbol < SHAPES
            ]
            excess = sum(
                surprisal(word, word_counts) - mean_surprisal(word_counts)
                for word, word_counts in rare_words
            )
            expected.append((doc_id, lang, excess / (len(tokens) + 1)))
    for broadcast_limit in (10**6, 200):
        metrics_df = compute_quality_metrics(docs_df, model, broadcast_limit)
        assert_same_rows(
            rows(metrics_df, "doc_id", "lang", "log_word_perplexity"), expected
        )


def test_rejects_garbled_words_with_valid_shapes(spark):
    # Use few syllables so that even long words recur, as they do in natural language.
    rng = random.Random(5)
    syllables = "ka lo mi su ra"
    clean_texts = [
        generate_prose(rng, rng.randint(4, 40), syllables) for _ in range(300)
    ]

    def garble(match: re.Match) -> str:
        return "".join(rng.choices(string.ascii_lowercase, k=len(match[0])))

    garbled_texts = [
        re.sub("[a-z]{6,}", garble, generate_prose(rng, 60, syllables))
        for _ in range(5)
    ]
    docs_df = create_documents_df(
        spark, [(None, text) for text in clean_texts] + [*enumerate(garbled_texts)]
    )
    rejected = rows(evaluate_quality(docs_df).filter("NOT kept"), "doc_id", "reason")
    assert_same_rows(
        rejected, [(doc_id, "high_word_perplexity") for doc_id in range(5)]
    )


def test_counts_match_reference_for_edge_case_and_repetitive_texts(spark):
    rng = random.Random(2)
    fragments = [
        "a b c d ",
        "a b c d e f g h\n",
        "A ",
        "é<|> ",
        "\n",
        " \n",
        "\r\n",
        "#1 ",
        "u v w x y z ",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(fragments, k=rng.randrange(25))) for _ in range(200)),
    ]
    docs = [*enumerate(texts), (None, texts[-1]), (9, texts[9])]
    quality_df = evaluate_quality(create_documents_df(spark, docs))
    assert_same_rows(
        rows(quality_df, "doc_id", *COUNT_COLUMNS, "base_failed"),
        [(doc_id, *counts_of(text)) for doc_id, text in docs],
    )
    assert quality_df.filter("kept IS NULL OR kept AND base_failed").isEmpty()


def test_rejects_low_and_high_perplexity_and_keeps_clean_duplicates(spark):
    rng = random.Random(3)
    clean_texts = [generate_prose(rng, rng.randint(4, 40)) for _ in range(300)]
    words = generate_prose(rng, 30).split()
    reason_by_text = {
        **{
            " | ".join(f"Item{menu}{n}" for n in range(200)): "low_perplexity"
            for menu in range(8)
        },
        " ".join(rng.sample(words, len(words))): "high_perplexity",
        "The same short line goes round and round again.\n" * 9: "repetitive",
        "Too short.": "too_short",
        None: "too_short",
    }
    clean_texts += clean_texts[:1] * 75 + [
        f"{max(clean_texts, key=len)} {n}" for n in range(75)
    ]
    docs_df = create_documents_df(
        spark,
        [(None, text, "aa") for text in clean_texts]
        + [(doc_id, text, "aa") for doc_id, text in enumerate(reason_by_text)],
    )
    assert_same_rows(
        rows(evaluate_quality(docs_df).filter("NOT kept"), "doc_id", "reason"),
        enumerate(reason_by_text.values()),
    )
    filtered_df = drop_low_quality(docs_df)
    assert filtered_df.columns == docs_df.columns
    assert_same_rows(rows(filtered_df, "text"), [(text,) for text in clean_texts])


def test_flags_rows_kept_without_perplexity_thresholds(spark):
    rng = random.Random(6)
    sizes = {"aa": 30, "bb": 29, None: 3}
    cases = [
        (generate_prose(rng, 20), lang, size < 30)
        for lang, size in sizes.items()
        for _ in range(size)
    ]
    cases += [cases[30], ("Too short.", "bb", False)]
    quality_df = evaluate_quality(
        create_documents_df(
            spark,
            [(doc_id, text, lang) for doc_id, (text, lang, _) in enumerate(cases)],
        )
    )
    assert_same_rows(
        rows(quality_df, "doc_id", "unjudged"),
        [(doc_id, flagged) for doc_id, (*_, flagged) in enumerate(cases)],
    )


def test_empty_input_returns_no_rows(spark):
    assert evaluate_quality(create_documents_df(spark, [])).isEmpty()


def test_quality_filter_agrees_with_sample_labels_not_used_in_training(
    spark, medium_dir
):
    labeled_df = queries.document_quality(spark, medium_dir).join(
        queries.read_table(spark, medium_dir, "labels"), "doc_id"
    )
    predictions_df = labeled_df.filter("NOT base_failed").selectExpr(
        "quality", "int(kept) AS kept"
    )
    keep_rate_by_label = dict(predictions_df.groupBy("quality").avg("kept").collect())
    assert keep_rate_by_label[1] > 0.98 and keep_rate_by_label[0] < 0.1


def test_evaluation_uses_materialized_scores_and_thresholds(spark):
    rng = random.Random(1)
    quality_df = evaluate_quality(
        create_documents_df(
            spark,
            [(doc_id, generate_prose(rng, 20), "en", None) for doc_id in range(40)],
        )
    )
    plan = quality_df._jdf.queryExecution().optimizedPlan().toString()
    assert "Window" not in plan and "Aggregate" not in plan
    assert (
        rows(quality_df, "upper_perplexity > 0 AND upper_word_perplexity > 0")
        == [(True,)] * 40
    )
