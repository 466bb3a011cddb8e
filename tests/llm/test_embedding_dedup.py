from __future__ import annotations

import numpy as np

from hearthmart.llm import queries
from hearthmart.llm.embedding_dedup import near_duplicate_vectors
from hearthmart.llm.spill_trees import SpillForest
from tests.compare import assert_same_rows, rows
from tests.llm.brute_force import find_connected_components
from tests.llm.made_up import table


def create_embeddings_df(spark, records):
    return table(spark, records, "vec_id long, embedding array<float>, label int")


def normalize_vectors(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def brute_force_dedup(records: list[tuple]) -> list[tuple]:
    ids, vectors, labels = map(np.array, zip(*records))
    vectors = normalize_vectors(vectors.astype(np.float32).astype(float))
    adjacency = (
        (vectors @ vectors.T >= 0.93)
        & (labels[:, None] == labels)
        & ~np.eye(len(ids), dtype=bool)
    )
    component_ids = find_connected_components(
        ids.tolist(), ids[np.argwhere(adjacency)].tolist()
    )
    return [
        (n, degree, component_ids[n], n == component_ids[n])
        for n, degree in zip(ids.tolist(), adjacency.sum(axis=1).tolist())
    ]


def test_deep_trees_find_pairs_just_above_threshold_and_none_below(spark):
    rng = np.random.default_rng(1)
    forest = SpillForest(leaf_size=24)
    anchors = normalize_vectors(rng.normal(size=(2000, 48)))
    orthogonal = rng.normal(size=(2000, 48))
    orthogonal = normalize_vectors(
        orthogonal - anchors * (anchors * orthogonal).sum(axis=1, keepdims=True)
    )
    cosines = np.resize([0.9301, 0.9299], (2000, 1))
    vectors = np.concatenate(
        [anchors, 7 * (cosines * anchors + np.sqrt(1 - cosines**2) * orthogonal)]
    )
    assert forest.plan(len(vectors), 1, 0.93)[0] >= 8

    result_df = near_duplicate_vectors(
        create_embeddings_df(
            spark, [(n, v, 0) for n, v in enumerate(vectors.tolist())]
        ),
        0.93,
        forest,
    )
    matches = rows(result_df.filter("n_links > 0"), "vec_id", "n_links", "component_id")
    assert set(matches) <= {(n, 1, n % 2000) for n in range(0, 4000, 2)}
    assert len(matches) >= 0.99 * 2000


def test_dense_clusters_are_tiled_without_double_counting_links(spark):
    rng = np.random.default_rng(2)
    cluster = rng.normal(size=16) + rng.normal(size=(150, 16)) / 20
    scattered = rng.normal(size=(300, 16))
    vectors = np.concatenate(
        [cluster, cluster[:20], np.repeat(scattered[:1], 200, axis=0), scattered]
    )
    records = [
        (int(n), vector, int(n % 5 == 0))
        for n, vector in zip(rng.permutation(len(vectors)), vectors.tolist())
    ]
    result_df = near_duplicate_vectors(
        create_embeddings_df(spark, records), 0.93, SpillForest(leaf_size=20)
    )
    assert_same_rows(result_df.collect(), brute_force_dedup(records))


def test_rows_with_invalid_vector_or_null_label_or_id_are_unmatched(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("inf"), 1.0],
    ]
    unmatched = [(n, vector, 1) for n, vector in enumerate(invalid_vectors * 2)]
    unmatched += [
        (20, [1.0, 0.0], None),
        (21, [1.0, 0.0], None),
        (22, [1.0, 0.0, 0.0], 1),
        (None, [1.0, 0.0], 1),
    ]
    matched = [(30, [3e38, 0.0], 1), (31, [1e-40, 0.0], 1), (31, [1e-40, 0.0], 1)]
    expected = [(n, 0, n, True) for n, *_ in unmatched] + [
        (n, 2, 30, n == 30) for n, *_ in matched
    ]
    assert_same_rows(
        near_duplicate_vectors(
            create_embeddings_df(spark, unmatched + matched)
        ).collect(),
        expected,
    )


def test_empty_input_returns_no_duplicates(spark):
    assert near_duplicate_vectors(create_embeddings_df(spark, [])).isEmpty()


def test_forest_plan_scales_with_input_size_and_respects_max_trees():
    plans = [
        SpillForest().plan(count, 1, 0.93) for count in (100, 10**4, 10**7, 10**10)
    ]
    assert plans[0] == (0, 1) and plans == sorted(set(plans))
    assert SpillForest(max_trees=8).plan(10**10, 0.01, 0.93)[1] <= 8


def test_sample_duplicates_match_brute_force(spark, small_dir):
    records = rows(
        queries.read_table(spark, small_dir, "embeddings"),
        "vec_id",
        "embedding",
        "label",
    )
    assert_same_rows(
        queries.embedding_duplicates(spark, small_dir).collect(),
        brute_force_dedup(records),
    )
