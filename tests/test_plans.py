"""Check that physical plans avoid operators that scale poorly and read only the required columns."""

from __future__ import annotations

import inspect
import re

import pytest

from hearthmart.layers.gold import build_star
from hearthmart.layers.model import FeedModel
from hearthmart.queries import analyses, requests, validation

QUERIES = [
    function
    for module in (analyses, requests)
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
]


def get_physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("query", QUERIES, ids=lambda query: query.__name__)
def test_plan_has_no_cross_joins_python_udfs_or_unpartitioned_windows(
    spark, messy_dir, query
):
    plan = get_physical_plan(query(spark, messy_dir))
    assert not re.search("CartesianProduct|NestedLoopJoin|EvalPython", plan)
    assert not re.search(r"Sort [^\n]*\n[^\n]*Exchange SinglePartition", plan)


def test_deduplication_uses_partial_aggregation_before_single_shuffle(spark, messy_dir):
    plan = get_physical_plan(FeedModel.from_parquet(spark, messy_dir).shifts)
    assert plan.count("Exchange hashpartitioning") == 1
    assert plan.index("Exchange hashpartitioning") < plan.index("partial_max")


def test_fact_resident_day_has_no_shuffle_sort_or_join_after_explode(spark, messy_dir):
    plan = get_physical_plan(
        build_star(FeedModel.from_parquet(spark, messy_dir), ["fact_resident_day"])[
            "fact_resident_day"
        ]
    )
    assert not re.search("Exchange|Sort|Join", plan[: plan.index("Generate explode")])


def test_late_arrival_audit_prunes_unused_columns(spark, messy_dir):
    schemas = re.findall(
        r"ReadSchema: struct<(.*)>",
        get_physical_plan(validation.late_arrival_audit(spark, messy_dir)),
    )
    assert [len(schema.split(",")) for schema in schemas] == [2] * 5
