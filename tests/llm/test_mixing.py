from __future__ import annotations

from collections import Counter

import pytest

from hearthmart.llm import queries
from hearthmart.llm.mixing import MixConfig, mix_sources, plan_mix, source_rates
from hearthmart.operators import sizing
from tests.compare import assert_same_rows, rows
from tests.llm.made_up import EDGE_CASE_TEXTS, create_documents_df, split_words


def create_source_documents_df(spark, source_sizes: dict):
    return create_documents_df(
        spark,
        [
            (n, "w " * size, "en", source)
            for n, (source, size) in enumerate(source_sizes.items())
        ],
    )


@pytest.mark.parametrize("small_table_bytes", [sizing.SMALL_TABLE_BYTES, -1])
def test_redistributes_excess_budget_until_no_source_exceeds_cap(
    spark, monkeypatch, small_table_bytes
):
    monkeypatch.setattr(sizing, "SMALL_TABLE_BYTES", small_table_bytes)
    docs_df = create_source_documents_df(
        spark, {"B": 10, "a": 300, "～": 130, "😀": 0, None: 160}
    )
    # B is capped at 20 of the 900 budgeted words. Redistributing its excess pushes the third source past its cap
    # of 260, so the two equally weighted sources split the remainder.
    expected = [
        ("B", 3.0, 20.0),
        ("a", 1.0, 310.0),
        ("～", 2.0, 260.0),
        ("😀", 3.0, 0.0),
        (None, 1.0, 310.0),
    ]
    assert_same_rows(
        rows(source_rates(docs_df, queries.RECIPE), "source", "weight", "target"),
        expected,
    )


def test_named_weights_exclude_unlisted_sources_and_may_leave_budget_unused(spark):
    config = MixConfig({"a": 1, None: 5}, budget=10, max_rate=3)
    rates_df = source_rates(
        create_source_documents_df(spark, {"a": 10, "b": 10, None: 20}), config
    )
    assert dict(rows(rates_df, "source", "rate")) == {"a": 3, "b": 0, None: 3}


def test_copy_counts_use_stochastic_rounding_of_sampling_rate(spark):
    corpus = [(n, "two words", "en", "ab"[n % 2]) for n in range(4000)]
    config = MixConfig({"a": 9, "b": 1}, budget=1.25, draws=1)
    plan = rows(
        plan_mix(create_documents_df(spark, corpus), config),
        "doc_id",
        "source",
        "copies",
    )
    counts = Counter((source, copies) for _, source, copies in plan)
    assert set(counts) == {("a", 2), ("a", 3), ("b", 0), ("b", 1)}
    assert 440 < counts["a", 3] < 560 and 440 < counts["b", 1] < 560
    mixed_df = mix_sources(
        create_documents_df(spark, corpus[::-1], partitions=5), config
    )
    assert Counter(doc_id for doc_id, in rows(mixed_df, "doc_id")) == {
        n: copies for n, _, copies in plan if copies
    }


def test_edge_case_rows_are_sized_and_pass_through_unchanged(spark):
    edge_cases = [*enumerate(EDGE_CASE_TEXTS), (None, "no id"), (3, "x")]
    docs_df = create_documents_df(spark, edge_cases)
    config = MixConfig([1], budget=2)
    assert_same_rows(
        rows(plan_mix(docs_df, config), "doc_id", "size"),
        [(n, len(split_words(text))) for n, text in edge_cases],
    )
    mixed_df = mix_sources(docs_df, config)
    assert mixed_df.columns == docs_df.columns
    assert_same_rows(mixed_df.collect(), docs_df.collect() * 2)


def test_empty_input_returns_empty_mix(spark):
    assert mix_sources(create_documents_df(spark, []), queries.RECIPE).isEmpty()


def test_mix_config_rejects_empty_weights():
    with pytest.raises(ValueError):
        MixConfig([])


def test_sample_sources_are_within_tolerance_of_targets(spark, medium_dir):
    mix_pdf = queries.source_mix(spark, medium_dir).toPandas()
    source_totals = mix_pdf.groupby("source").agg({"taken": "sum", "target": "first"})
    assert source_totals.target.sum() == pytest.approx(1.5 * mix_pdf["size"].sum())
    assert (mix_pdf.taken <= 2 * mix_pdf["size"]).all()
    assert (source_totals.taken / source_totals.target).between(0.95, 1.05).all()
