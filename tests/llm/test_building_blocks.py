from __future__ import annotations

import operator
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from hearthmart.llm import tasks
from hearthmart.llm.arrays import SortedHashArray
from hearthmart.llm.columns import prefix_scan
from hearthmart.llm.events import count_events
from hearthmart.llm.groups import label_components
from hearthmart.llm.kneser_ney import assign_folds
from hearthmart.llm.tasks import (
    BATCH_BYTES,
    BATCH_BYTES_SETTING,
    rebatch_by_size,
    map_batches,
    map_groups,
)
from hearthmart.llm.words import SHAPES, Words
from tests.compare import rows
from tests.llm.brute_force import find_connected_components, get_shingles
from tests.llm.made_up import split_words

property_settings = settings(deadline=None, database=None, derandomize=True)
texts_strategy = st.lists(
    st.lists(
        st.sampled_from(["a", "A", "é", "\0", " ", "\n", "\x1c", "abcdefgh", "!"])
    ).map("".join)
)


@property_settings
@given(texts_strategy)
def test_word_hashes_are_equal_iff_words_are_equal(texts):
    words = Words([text.encode() for text in texts])
    expected = [split_words(text) for text in texts]
    assert words.counts.tolist() == [*map(len, expected)]
    word_features = set(
        zip(sum(expected, []), words.hashes.tolist(), words.shapes.tolist())
    )
    assert (
        len(word_features)
        == len({word for word, *_ in word_features})
        == len(set(words.hashes))
    )
    assert all(0 < shape < SHAPES for shape in words.shapes)


@property_settings
@given(texts_strategy, st.integers(1, 4))
def test_hashed_shingles_preserve_set_sizes_and_overlaps(texts, width):
    hashes, offsets = Words([text.encode() for text in texts], lower=True).shingle_sets(
        width
    )
    hashed = [hashes[start:stop].tolist() for start, stop in pairwise(offsets)]
    expected = [get_shingles(text, width) for text in texts]
    assert [*map(len, hashed)] == [*map(len, expected)]
    assert [len({*a} & {*b}) for a in hashed for b in hashed] == [
        len(a & b) for a in expected for b in expected
    ]


@property_settings
@given(texts_strategy)
def test_fold_assignment_is_independent_of_other_texts_in_batch(texts):
    batch = [text.encode() for text in ["", *texts, ""]]
    assert assign_folds(Words(batch)).tolist() == [
        assign_folds(Words([text]))[0] for text in batch
    ]


@property_settings
@given(
    st.dictionaries(st.integers(-(2**63), 2**63 - 1), st.integers(1, 99)),
    st.lists(st.integers(-9, 9)),
)
def test_sorted_hash_array_lookup_matches_dict(entries, extra_keys):
    lookup_keys = [*entries, *extra_keys]
    array = SortedHashArray(
        np.array([*entries], np.int64), np.array([*entries.values()], np.int64)
    )
    values, found = array.look_up(np.array(lookup_keys, np.int64))
    assert list(zip(values, found)) == [
        (entries.get(key, 0), key in entries) for key in lookup_keys
    ]


def test_sorted_hash_array_lookup_with_dense_keys():
    keys = np.arange(0, 400_000, 2)
    values, found = SortedHashArray(keys, keys + 1).look_up(np.arange(400_000))
    assert (
        (values[::2] == keys + 1).all() and found[::2].all() and not found[1::2].any()
    )


@property_settings
@given(st.lists(st.tuples(st.integers(0, 29), st.integers(0, 29)), max_size=40))
def test_components_are_labelled_with_min_node_id(edges):
    expected = find_connected_components(range(30), edges)
    assert label_components(30, *np.array(edges, int).reshape(-1, 2).T).tolist() == [
        *map(expected.get, range(30))
    ]


def test_rebatching_preserves_rows_and_order():
    batch = pa.record_batch({"text": ["a" * 30, None, "b" * 4, "", "c" * 9]})
    rebatched = list(rebatch_by_size([batch, batch[:0]], size=10))
    assert len(rebatched) > 1 and pa.concat_batches(rebatched) == batch


def test_map_groups_does_not_split_groups_across_batches(spark, configured):
    with configured({"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        keyed_df = spark.range(100).selectExpr("id % 9 AS key")
        sizes_df = map_groups(
            keyed_df,
            "key",
            lambda group: [(group["key"][0].as_py(), len(group))],
            "key long, size long",
        )
        assert rows(sizes_df) == [(key, len(range(key, 100, 9))) for key in range(9)]


def test_count_events_handles_more_events_than_fit_in_task_buffer(spark):
    counts_df = count_events(
        spark.sql("SELECT 'any' AS text"), lambda batch: np.arange(13_000_001) % 2
    )
    assert rows(counts_df) == [(0, 6_500_001), (1, 6_500_000)]


def test_prefix_scan_computes_running_totals_for_varying_lengths(spark):
    arrays_df = spark.range(20).selectExpr(
        "slice(sequence(1, 20), 1, int(id)) AS values"
    )
    for values, totals in arrays_df.select(
        "values", prefix_scan(F.col("values"), operator.add)
    ).collect():
        assert totals == list(accumulate(values))


def test_rebatching_ignores_input_boundaries_and_counts_empty_texts_toward_size():
    batch = pa.record_batch({"text": ["x" * (n % 7) for n in range(100)]})
    assert list(
        rebatch_by_size((batch[n : n + 3] for n in range(0, 100, 3)), size=40)
    ) == list(rebatch_by_size([batch], size=40))
    row_counts = [
        *map(len, rebatch_by_size([pa.record_batch({"text": ["", None] * 500})] * 50))
    ]
    assert sum(row_counts) == 50_000 and max(row_counts) < 11_000


def test_session_config_overrides_default_batch_size(spark, configured):
    def get_max_batch_bytes() -> int:
        texts_df = spark.range(0, 2000, 1, 1).selectExpr(
            "repeat(string(id), 1000) AS text"
        )
        sizes_df = map_batches(
            texts_df,
            lambda batches: [{"size": [batch.nbytes for batch in batches]}],
            "size long",
        )
        return max(row.size for row in sizes_df.collect())

    assert get_max_batch_bytes() < 1.1 * BATCH_BYTES
    with configured({BATCH_BYTES_SETTING: 4 * BATCH_BYTES}):
        assert get_max_batch_bytes() > 3 * BATCH_BYTES


def test_requests_jvm_memory_release_after_each_scratch_table(spark, monkeypatch):
    results = []
    original_release = tasks.release_jvm_memory
    monkeypatch.setattr(
        tasks,
        "release_jvm_memory",
        lambda session: results.append(original_release(session)),
    )
    with tasks.scratch_tables() as store:
        assert rows(store(store(spark.range(2)))) == [(0,), (1,)]
    assert results in ([True, True], [False, False])
