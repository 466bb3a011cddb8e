from __future__ import annotations

import math
import random
from collections import Counter, defaultdict

import pytest

from hearthmart.llm import queries
from hearthmart.llm.language_id import identify_languages, train_language_identifier
from tests.compare import rows
from tests.llm.made_up import EDGE_CASE_TEXTS, create_documents_df, generate_prose

NGRAM_ORDER = 3
SYLLABLES = {"aa": "ka lo mi ten su", "bb": "sch ü ber ei ßt"}


def get_byte_contexts(text: str):
    """Yield each byte with its preceding contexts, longest first."""
    padded = b"\xff" * NGRAM_ORDER + text.encode()
    for i in range(NGRAM_ORDER, len(padded)):
        yield padded[i], [padded[i - order : i] for order in range(NGRAM_ORDER, -1, -1)]


def code_bits(text: str, training_texts: list[str]) -> float:
    """Compute the reference code length in bits using PPM method C with exclusion, one escape at a time."""
    context_counts, bits = defaultdict(Counter), 0.0
    for byte, contexts in (
        entry for example in training_texts for entry in get_byte_contexts(example)
    ):
        for context in contexts:
            context_counts[context][byte] += 1
    for byte, contexts in get_byte_contexts(text):
        excluded = set()
        for counts in filter(None, map(context_counts.get, contexts)):
            total = sum(
                count for symbol, count in counts.items() if symbol not in excluded
            ) + len(counts)
            bits -= math.log2(counts.get(byte, len(counts)) / total)
            if byte in counts:
                break
            excluded |= counts.keys()
        else:
            bits += math.log2(257 - len(excluded))
    return bits


@pytest.fixture(scope="module")
def examples():
    rng = random.Random(1)
    return {
        lang: [generate_prose(rng, 6, syllables) for _ in range(8)] * 2
        for lang, syllables in SYLLABLES.items()
    }


@pytest.fixture(scope="module")
def trees(spark, examples):
    labelled_rows = [
        (None, text, lang) for lang, texts in examples.items() for text in texts
    ]
    return train_language_identifier(
        create_documents_df(
            spark, [*labelled_rows, (1, "unlabelled", None), (2, None, "cc")]
        ),
        NGRAM_ORDER,
    )


@pytest.mark.parametrize("broadcast_numbers", [10**6, 300, 0])
def test_code_lengths_match_reference_regardless_of_broadcast_limit(
    spark, examples, trees, broadcast_numbers
):
    texts = [
        *EDGE_CASE_TEXTS,
        *(
            generate_prose(random.Random(9), 3, syllables)
            for syllables in SYLLABLES.values()
        ),
    ]
    predictions = identify_languages(
        create_documents_df(spark, [*enumerate(texts)] * 2), trees, broadcast_numbers
    ).collect()
    assert len(predictions) == 2 * len(texts)
    for row in predictions:
        expected = {
            lang: code_bits(texts[row.doc_id] or "", training_texts)
            for lang, training_texts in examples.items()
        }
        assert row.code_bits == pytest.approx(expected, rel=1e-9)


def test_prediction_requires_a_letter_and_ignores_input_label(spark, trees):
    expected = {None: "und", "": "und", "12 😀!": "und", "kalomi": "aa", "schüßt": "bb"}
    predictions_df = identify_languages(
        create_documents_df(
            spark, [(n, text, "aa") for n, text in enumerate(expected)]
        ),
        trees,
    )
    actual = rows(predictions_df, "doc_id", "lang_pred", "round(score, 2)")
    assert actual == [
        (n, lang, float(lang != "und")) for n, lang in enumerate(expected.values())
    ]


def test_language_ties_are_broken_alphabetically(spark):
    docs_df = create_documents_df(spark, [(1, "same", "zz"), (2, "same", "yy")])
    assert (
        rows(
            identify_languages(docs_df, train_language_identifier(docs_df)),
            "lang_pred",
            "score",
        )
        == [("yy", 0.5)] * 2
    )


def test_handles_empty_training_set_and_empty_input(spark, trees):
    empty_df = create_documents_df(spark, [])
    predictions_df = identify_languages(
        create_documents_df(spark, [(1, "text")]), train_language_identifier(empty_df)
    )
    assert rows(predictions_df) == [(1, "und", 0.0, {})]
    assert identify_languages(empty_df, trees).isEmpty()


def test_accuracy_on_held_out_sample_documents(spark, medium_dir):
    docs_df = queries.read_table(spark, medium_dir, "documents")
    labelled_df = queries.document_languages(spark, medium_dir).join(docs_df, "doc_id")
    count, accuracy = (
        labelled_df.filter("held_out")
        .selectExpr("count(*)", "avg(int(lang = lang_pred))")
        .first()
    )
    assert count > 200 and accuracy > 0.98
