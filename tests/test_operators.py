"""Test the generic operators against brute-force implementations, using random data with one hot key."""

from __future__ import annotations

import random
from collections import Counter
from datetime import date, timedelta

import pytest

from hearthmart.functions.dates import Period
from hearthmart.operators import range_totals as range_totals_module
from hearthmart.operators import spans
from hearthmart.operators.components import connected_components
from hearthmart.operators.joins import skew_join
from hearthmart.operators.newest import newest
from hearthmart.operators.ordering import with_row_number, with_preceding_aggregate
from hearthmart.operators.range_totals import (
    compute_monthly_range_totals,
    compute_range_totals,
)
from hearthmart.operators.sizing import broadcast_if_small
from hearthmart.sources.storage import materialize
from tests.compare import assert_same_rows, rows

PERIOD = Period(date(2024, 1, 1), date(2024, 3, 31))
SPAN_SCHEMA = "key string, first_date date, last_date date, amount bigint"
MULTI_PARTITION_CONF = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "7",
}


def days(first: date, last: date) -> list[date]:
    return [first + timedelta(n) for n in range((last - first).days + 1)]


def random_date(rng: random.Random) -> date:
    return date(2023, 12, 10) + timedelta(rng.randrange(130))


def random_spans(seed: int, count: int = 30) -> list[tuple]:
    rng = random.Random(seed)
    starts = [(rng.choice("aaabc"), random_date(rng)) for _ in range(count)]
    return [
        (key, day, day + timedelta(rng.choice([0, 1, 5, 35])), rng.randint(-2, 5))
        for key, day in starts
    ]


def random_ranges(seed: int) -> list[tuple]:
    rng = random.Random(seed)
    return [
        (n, rng.choice("abz"), *(rng.choice([None, random_date(rng)]) for _ in "ab"))
        for n in range(80)
    ]


def test_newest_ranks_null_lowest_and_groups_null_keys(spark):
    versions = [
        ("a", 1, "z"),
        ("a", 2, None),
        ("a", 2, "b"),
        ("a", 2, "b"),
        (None, None, "x"),
        (None, 0, None),
    ]
    df = spark.createDataFrame(versions, "key string, turn int, value string")
    assert_same_rows(
        newest(df, ["key"], ["turn", "value"]).collect(),
        [("a", 2, "b", 4), (None, 0, None, 2)],
    )


@pytest.mark.parametrize(
    "prepare", [materialize, lambda df: df], ids=["small", "of unknown size"]
)
def test_row_numbers_are_consecutive_in_code_point_order(spark, configured, prepare):
    ids = [
        f"{prefix}{n}"
        for n in range(200)
        for prefix in ("R", "r", "É", "～", "\U0001f600")
    ]
    with configured(MULTI_PARTITION_CONF):
        numbered_df = with_row_number(
            prepare(spark.createDataFrame([(i,) for i in ids], "id string")),
            ["id"],
            "key",
        )
        assert_same_rows(
            numbered_df.union(numbered_df).collect(),
            2 * list(enumerate(sorted(ids), 1)),
        )
        assert numbered_df.filter("id = 'r0'").first().key == 201


def test_with_row_number_handles_empty_input(spark):
    assert with_row_number(spark.range(0), ["id"], "key").count() == 0


@pytest.mark.parametrize("function", [sum, max])
@pytest.mark.parametrize("rows_per_task", [10, 10_000], ids=["split", "whole"])
def test_running_aggregate_is_unaffected_by_hot_key_splitting(
    spark, configured, function, rows_per_task
):
    rng = random.Random(3)
    events = [
        (rng.choice("ahhhhhhz"), seq, rng.choice([None, rng.randint(-seq, seq)]))
        for seq in range(400)
    ]
    expected = []
    for key, seq, value in events:
        preceding_values = [
            v for k, s, v in events if k == key and s < seq and v is not None
        ]
        expected.append(
            (key, seq, value, function(preceding_values) if preceding_values else None)
        )
    df = spark.createDataFrame(
        rng.sample(events, len(events)), "key string, turn int, value bigint"
    )
    with configured(MULTI_PARTITION_CONF):
        result_df = with_preceding_aggregate(
            df, ["key"], ["turn"], function.__name__, "value", "so_far", rows_per_task
        )
        assert_same_rows(result_df.collect(), expected)


def test_clip_and_split_by_month_preserve_days_in_period(spark):
    input_spans = random_spans(1)
    monthly_df = spans.split_by_month(
        spans.clip_to_period(spark.createDataFrame(input_spans, SPAN_SCHEMA), PERIOD)
    )
    period_days = set(days(PERIOD.start, PERIOD.as_of))
    expected = [
        (k, day.replace(day=1), day)
        for k, first, last, _ in input_spans
        for day in period_days & set(days(first, last))
    ]
    assert_same_rows(
        rows(spans.explode_by_day(monthly_df), "key", "month", "date"), expected
    )


def test_sum_overlapping_spans_matches_daily_totals(spark):
    input_spans = random_spans(2)
    expected = [
        (
            key,
            day,
            sum(
                amount
                for k, first, last, amount in input_spans
                if k == key and first <= day <= last
            ),
        )
        for key in "abc"
        for day in days(
            min(s[1] for s in input_spans if s[0] == key),
            max(s[2] for s in input_spans if s[0] == key),
        )
    ]
    totals_df = spans.explode_by_day(
        spans.sum_overlapping_spans(
            spark.createDataFrame(input_spans, SPAN_SCHEMA), ["key"], ["amount"]
        )
    )
    assert_same_rows(rows(totals_df, "key", "date", "amount"), expected)


def test_disjoint_spans_and_gaps_are_complementary(spark):
    input_spans = random_spans(3, count=14)
    df = spark.createDataFrame(input_spans, SPAN_SCHEMA)
    covered = {
        (key, day) for key, first, last, _ in input_spans for day in days(first, last)
    }
    assert_same_rows(
        spans.explode_by_day(spans.remove_overlaps(df, ["key"])).collect(), covered
    )

    gaps_df = spans.find_gaps(
        df,
        spark.createDataFrame([("a",), ("b",), ("never",)], "key string"),
        ["key"],
        PERIOD,
    )
    uncovered = {
        (key, day)
        for key in ("a", "b", "never")
        for day in days(PERIOD.start, PERIOD.as_of)
    } - covered
    assert_same_rows(spans.explode_by_day(gaps_df).collect(), uncovered)
    assert all(
        (key, last + timedelta(1)) not in uncovered
        for key, _, last in gaps_df.collect()
    )


def test_diff_spans_returns_exactly_the_changed_days(spark):
    def make_disjoint_spans(seed: int) -> list[tuple]:
        rng, sampled_spans = random.Random(seed), []
        for key in rng.sample("abcd", 3):
            boundaries = sorted({random_date(rng) for _ in range(12)})
            segments = [
                (key, a, b - timedelta(1), rng.choice([None, 1, 2]))
                for a, b in zip(boundaries, boundaries[1:])
            ]
            sampled_spans += rng.sample(segments, 8)
        return sampled_spans

    old, new = (
        {
            (k, day): (v,)
            for k, a, b, v in make_disjoint_spans(seed)
            for day in days(a, b)
        }
        for seed in (1, 2)
    )
    diff_df = spans.diff_spans(
        *(
            spark.createDataFrame(make_disjoint_spans(seed), SPAN_SCHEMA)
            for seed in (1, 2)
        ),
        ["key"],
    )
    actual = spans.explode_by_day(diff_df).collect()
    expected = {
        day: (old.get(day), new.get(day))
        for day in old | new
        if old.get(day) != new.get(day)
    }
    assert {(row.key, row.date): (row.before, row.after) for row in actual} == expected
    assert len(actual) == len(expected)


def test_range_totals_match_sum_of_daily_amounts(spark):
    input_spans = random_spans(6)
    ranges = random_ranges(7)
    daily_totals = Counter()
    for key, first, last, amount in input_spans:
        daily_totals.update({(key, day): amount for day in days(first, last)})
    ranges_df = spark.createDataFrame(
        ranges, "id int, key string, start_date date, end_date date"
    )
    valid_ranges = [
        (n, key, start or date.min, end or date.max) for n, key, start, end in ranges
    ]
    valid_ranges = [
        (n, key, start, end) for n, key, start, end in valid_ranges if start <= end
    ]

    facts_df = spark.createDataFrame(input_spans, SPAN_SCHEMA)
    totals_df = compute_range_totals(ranges_df, facts_df, ["key"], ["amount"])
    expected = [
        (
            n,
            sum(
                v for (k, day), v in daily_totals.items() if k == key and a <= day <= b
            ),
        )
        for n, key, a, b in valid_ranges
    ]
    assert_same_rows(rows(totals_df, "id", "amount"), expected)

    monthly_totals = Counter()
    for n, key, start, end in valid_ranges:
        for (k, day), amount in daily_totals.items():
            monthly_totals[n, day.replace(day=1)] += (
                amount if k == key and start <= day <= end else 0
            )
    monthly_df = compute_monthly_range_totals(
        ranges_df, facts_df, ["key"], ["amount"]
    ).filter("amount <> 0")
    assert_same_rows(
        rows(monthly_df, "id", "month", "amount"),
        [(*k, total) for k, total in monthly_totals.items() if total],
    )


def test_outlier_dates_do_not_affect_range_totals_or_materialized_row_count(
    spark, monkeypatch
):
    materialized_dfs = []
    monkeypatch.setattr(
        range_totals_module,
        "materialize",
        lambda df: materialized_dfs.append(df) or materialize(df),
    )
    ranges_df = spark.sql(
        "SELECT 'a' AS key, DATE'2024-01-10' AS start_date, DATE'2024-01-19' AS end_date"
    )
    baseline = [("a", date(2024, 1, 1), date(2024, 1, 12), 5)]
    outliers = [("a", day, day, 1) for day in (date(1678, 1, 1), date(2261, 12, 31))]
    for facts in (baseline, baseline + outliers):
        totals_df = compute_range_totals(
            ranges_df, spark.createDataFrame(facts, SPAN_SCHEMA), ["key"], ["amount"]
        )
        assert rows(totals_df, "amount") == [(15,)]
        assert (
            materialized_dfs[-1].count() == 2
            and "array" not in materialized_dfs[-1].schema.simpleString()
        )
    month_to_date_df = range_totals_module._compute_month_to_date_totals(
        spark.createDataFrame(facts, SPAN_SCHEMA), ["key"], ["amount"]
    )
    assert rows(month_to_date_df, "year(month)", "size(_through)") == [
        (1678, 1),
        (2024, 12),
        (2261, 1),
    ]


def test_connected_components_handles_long_chains_and_hubs(spark):
    chain = random.Random(8).sample(range(100, 160), 60)
    edges = [
        *zip(chain, chain[1:]),
        *((999, spoke) for spoke in range(500, 700)),
        (7, 7),
        (2, 1),
        (1, 2),
        (3, None),
    ]
    expected = [
        *((node, 100) for node in range(101, 160)),
        *((node, 500) for node in [*range(501, 700), 999]),
        (2, 1),
    ]
    assert_same_rows(
        connected_components(spark.createDataFrame(edges, "a int, b int")).collect(),
        expected,
    )


def test_skew_join_lets_aqe_split_hot_key(spark, configured):
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }
    events_df = spark.range(0, 100_000, 1, 8).selectExpr(
        "if(pmod(id, 50) = 0, id, -1) AS key", "id"
    )
    with configured(settings):
        joined_df = skew_join(events_df, events_df.groupBy("key").count(), ["key"])
        assert Counter(row["count"] for row in joined_df.collect()) == {
            98_000: 98_000,
            1: 2_000,
        }
        assert "skew=true" in joined_df._jdf.queryExecution().executedPlan().toString()


def test_broadcast_if_small_only_broadcasts_small_tables(spark):
    small_df, large_df = (
        materialize(spark.range(count).selectExpr("xxhash64(id) AS id"))
        for count in (10, 400_000)
    )
    assert broadcast_if_small(small_df) is not small_df
    assert broadcast_if_small(large_df) is large_df
