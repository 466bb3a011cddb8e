"""Tests for sketch error bounds and anomaly message formatting."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest

from hearthmart.feeds import FEEDS
from hearthmart.queries import analyses, validation
from tests.compare import query_reference

parametrize_datasets = pytest.mark.parametrize("data", ["messy_dir", "medium_dir"])


def is_close(estimate: int, exact: int) -> bool:
    return abs(estimate - exact) <= max(2, 0.05 * exact)


@parametrize_datasets
def test_headcounts_count_shared_staff_once(spark, request, data):
    data_dir = request.getfixturevalue(data)
    employee_ids = {}
    query = "SELECT community_id, region, month, employee_id FROM result JOIN communities USING (community_id)"
    for community_id, region, month, employee_id in query_reference(
        data_dir, "costed_shifts", f"{query} WHERE employee_id NOTNULL"
    ):
        for area in (
            ("community", community_id),
            ("region", region),
            ("company", "all"),
        ):
            for period in (month, None):
                employee_ids.setdefault((*area, period), []).append(employee_id)
    actual = {
        tuple(row[:3]): row
        for row in analyses.approx_staff_headcount(spark, data_dir).collect()
    }
    assert {key: row.shift_count for key, row in actual.items()} == {
        key: len(ids) for key, ids in employee_ids.items()
    }
    assert all(
        is_close(actual[key].headcount, len(set(ids)))
        for key, ids in employee_ids.items()
    )


@parametrize_datasets
def test_cost_quantiles_are_observed_values_within_rank_error(spark, request, data):
    data_dir = request.getfixturevalue(data)
    query = """SELECT region, role, month, list(hours_worked * hourly_rate)
               FROM result JOIN communities USING (community_id) WHERE hours_worked NOTNULL GROUP BY ALL"""
    costs = {
        row[:3]: sorted(row[3])
        for row in query_reference(data_dir, "costed_shifts", query)
    }
    actual = {
        tuple(row[:3]): row
        for row in analyses.approx_shift_cost_quantiles(spark, data_dir).collect()
    }
    assert {key: row.shift_count for key, row in actual.items()} == {
        key: len(group) for key, group in costs.items()
    }
    for key, group in costs.items():
        for quantile, estimate in zip((0.5, 0.9, 0.99), actual[key][4:]):
            ranks = [rank for rank, cost in enumerate(group, 1) if cost == estimate]
            assert (
                min(abs(rank - quantile * len(group)) for rank in ranks)
                <= 0.01 * len(group) + 1
            )


@parametrize_datasets
def test_export_profiles_are_exact_except_for_distinct_count(spark, request, data):
    data_dir = request.getfixturevalue(data)
    column_values = {}
    for feed in FEEDS:
        for row in pq.read_table(f"{data_dir}/{feed.name}.parquet").to_pylist():
            for column in feed.columns:
                column_values.setdefault(
                    (feed.name, row["source_file"], column), []
                ).append(row[column])
    actual = {
        tuple(row[:3]): row
        for row in validation.approx_export_profile(spark, data_dir).collect()
    }
    assert actual.keys() == column_values.keys()
    for key, values in column_values.items():
        distinct = {value for value in values if value is not None}
        assert actual[key][3:6] == (
            len(values),
            values.count(None),
            max(map(len, distinct), default=None),
        )
        assert (
            is_close(actual[key].distinct_values, len(distinct))
            if distinct
            else actual[key].distinct_values == 0
        )


def test_each_anomaly_reason_has_distinct_message_template(spark, messy_dir):
    noun_by_reason = {
        "acuity_score_out_of_range": "resident",
        "future_dated_discharge": "resident",
        "unresolvable_hourly_rate": "shift record",
        "duplicate_lead_id_conflicting_data": "lead",
        "unknown_community_id": "record",
    }
    counts = {row[:3]: row[3] for row in query_reference(messy_dir, "anomaly_log")}
    message_rows = validation.anomaly_sentences(spark, messy_dir).collect()
    assert sorted(tuple(row[:3]) for row in message_rows) == sorted(counts)
    templates = set()
    for feed, reason, source_file, subject, message in message_rows:
        count = counts[feed, reason, source_file]
        assert subject == f"{count} {noun_by_reason[reason]}" + (
            "" if count == 1 else "s"
        )
        prefix = f"{subject} in the {feed} feed "
        suffix = f" (source: {source_file})"
        assert message.startswith(prefix) and message.endswith(suffix)
        templates.add(message.removeprefix(prefix).removesuffix(suffix))
    assert len(templates) == len(noun_by_reason)
