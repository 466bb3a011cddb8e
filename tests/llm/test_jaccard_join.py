from __future__ import annotations

import random
from collections import Counter
from fractions import Fraction

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from hearthmart.llm import jaccard_join, queries
from hearthmart.llm.jaccard_join import (
    count_links,
    drop_near_duplicates,
    near_duplicate_groups,
)
from hearthmart.llm.prefix_tree import PrefixTree
from tests.compare import assert_same_rows, rows
from tests.llm.brute_force import (
    find_connected_components,
    get_shingles,
    find_similar_pairs,
)
from tests.llm.made_up import EDGE_CASE_TEXTS, create_documents_df


def compute_expected_groups(texts: dict, width: int, threshold_pct: int) -> list[tuple]:
    shingles = {doc_id: get_shingles(text, width) for doc_id, text in texts.items()}
    return [
        (n, len(shingles[n]), root)
        for n, root in find_connected_components(
            shingles, find_similar_pairs(shingles, threshold_pct)
        ).items()
    ]


def generate_near_duplicate_texts(seed: int) -> dict[int, str]:
    """Generate clusters of texts through successive random edits, so many pairs fall near any similarity threshold."""
    rng, word_lists = random.Random(seed), [[]]
    for _ in range(400):
        words = (
            list(rng.choice(word_lists[-12:]))
            if rng.random() < 0.9
            else rng.choices(range(25), k=rng.randrange(90))
        )
        for _ in range(rng.randrange(4)):
            pos = rng.randint(0, len(words))
            words[pos : pos + rng.randrange(3)] = rng.choices(
                range(25), k=rng.randrange(3)
            )
        word_lists.append(words)
    texts = [
        " ".join(f"{rng.choice('wW')}{word}" for word in words) for words in word_lists
    ] + EDGE_CASE_TEXTS * 2
    return dict(zip(rng.sample(range(-500, 500), len(texts)), texts))


@settings(deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.tuples(st.sets(st.integers(0, 9), min_size=1), st.integers(0, 2)), min_size=2
    ),
    st.integers(1, 10),
)
def test_prefix_tree_search_matches_brute_force(sets, threshold_tenths):
    (probe, n_probe_only), *indexed = sets
    tree = PrefixTree(
        [np.array(sorted(tokens)) for tokens, _ in indexed],
        [len(tokens) + n for tokens, n in indexed],
    )
    similarities = [
        Fraction(len(tokens & probe), len(tokens | probe) + n_probe_only + n)
        for tokens, n in indexed
    ]
    expected = [
        i
        for i, similarity in enumerate(similarities)
        if 10 * similarity >= threshold_tenths
    ]
    assert (
        sorted(
            tree.similar(
                np.array(sorted(probe)),
                len(probe) + n_probe_only,
                Fraction(threshold_tenths, 10),
            )
        )
        == expected
    )


@pytest.mark.parametrize(
    ("width", "percent", "sets_per_cell"), [(4, 85, 48), (5, 80, 2), (2, 60, 1)]
)
def test_groups_match_brute_force(spark, width, percent, sets_per_cell):
    texts = generate_near_duplicate_texts(seed=width)
    groups_df = near_duplicate_groups(
        create_documents_df(spark, texts.items()), width, percent / 100, sets_per_cell
    )
    assert_same_rows(
        groups_df.collect(), compute_expected_groups(texts, width, percent)
    )


def test_link_counts_match_brute_force(spark):
    texts = [*generate_near_duplicate_texts(seed=1).items()]
    texts += texts[::7]
    shingles = {i: get_shingles(text, 3) for i, (_, text) in enumerate(texts)}
    expected_counts = Counter(
        i for pair in find_similar_pairs(shingles, 75) for i in pair
    )
    counts_df = count_links(
        create_documents_df(spark, texts), width=3, threshold=0.75, sets_per_cell=3
    )
    assert_same_rows(
        counts_df.collect(),
        [(doc_id, expected_counts[i]) for i, (doc_id, _) in enumerate(texts)],
    )


def test_large_near_duplicate_group_is_connected_without_visits(spark, monkeypatch):
    def spy_on_visits(prefixes_df):
        visits_df = original_visits(prefixes_df)
        visit_counts.append(visits_df.count())
        return visits_df

    visit_counts = []
    original_visits = jaccard_join._visits
    monkeypatch.setattr(jaccard_join, "_visits", spy_on_visits)
    words = [f"w{n}" for n in range(70)]
    # Each variant is similar to the original, but most aren't similar to each other.
    variants = [
        (n, " ".join([*words[: n % 70], f"own{n}", *words[n % 70 + 1 :]]))
        for n in range(3000)
    ]
    groups_df = near_duplicate_groups(
        create_documents_df(spark, [*variants, (5000, " ".join(words))])
    )
    assert rows(groups_df.groupBy("component_id").count()) == [(0, 3001)]
    assert visit_counts == [0]


def test_drop_near_duplicates_keeps_one_row_per_group(spark):
    text = " ".join(f"w{n}" for n in range(8))
    at_threshold = f"{text} one"
    below_threshold = f"x y {text}"
    expected = [
        (1, text),
        (3, below_threshold),
        (4, None),
        (5, None),
        (6, ""),
        (None, text),
        (7, "second text"),
    ]
    docs_df = create_documents_df(
        spark,
        [*expected, (1, text), (2, at_threshold), (8, text.upper()), (7, "first text")],
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert_same_rows(rows(deduplicated_df, "doc_id", "text"), expected)


def test_empty_input_returns_no_groups(spark):
    assert near_duplicate_groups(create_documents_df(spark, [])).isEmpty()


def test_sample_groups_match_brute_force(spark, small_dir):
    texts = dict(
        rows(queries.read_table(spark, small_dir, "documents"), "doc_id", "text")
    )
    assert_same_rows(
        queries.shingle_groups(spark, small_dir).collect(),
        compute_expected_groups(texts, 4, 85),
    )
