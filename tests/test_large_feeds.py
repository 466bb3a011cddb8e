"""Tests that large-table plans match the reference results and sort only shifts with multiple versions."""

from __future__ import annotations

from collections import Counter
from contextlib import contextmanager
from itertools import pairwise

import pytest
from pyspark.sql import DataFrameWriter

from hearthmart.analytics import labor
from hearthmart.feeds import UNIT_SNAPSHOTS
from hearthmart.layers import cleaning, entities
from hearthmart.layers.gold import build_star
from hearthmart.layers.model import FeedModel
from hearthmart.operators import key_filter, sizing
from hearthmart.operators.newest import newest
from hearthmart.quality import checks
from hearthmart.queries import analyses, predictions, streams, tables, validation
from hearthmart.sources import keyed_table, storage
from hearthmart.sources.landed import Landed
from tests.compare import assert_matches_reference, assert_same_rows, rows


@pytest.fixture(scope="module", autouse=True)
def every_table_is_large():
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(sizing, "LARGE_INPUT_BYTES", 0)
        patch.setattr(storage, "MAX_SORTED_BYTES", 0)
        yield


@contextmanager
def sorted_rows(id_column: str, *modules):
    """Spy on ``newest`` in ``modules`` and yield the input row counts of calls whose first key is ``id_column``."""
    row_counts = []

    def newest_spy(df, key, order):
        if key[0] == id_column:
            row_counts.append(df.count())
        return newest(df, key, order)

    with pytest.MonkeyPatch.context() as patch:
        for module in modules:
            patch.setattr(module, "newest", newest_spy)
        yield row_counts


@contextmanager
def sorting_only_repeated_shifts(dataset: dict):
    version_counts = Counter(shift["shift_id"] for shift in dataset["shifts"]).values()
    assert 1 in version_counts
    with sorted_rows("shift_id", cleaning, labor) as row_counts:
        yield
    assert set(row_counts) == {sum(count for count in version_counts if count > 1)}


@pytest.mark.parametrize(
    ("words", "alone_count"), [(1, range(1)), (16, range(1, 900)), (1 << 19, [900])]
)
def test_duplicate_keys_are_never_marked_unique_at_any_filter_saturation(
    spark, monkeypatch, words, alone_count
):
    monkeypatch.setattr(key_filter, "WORDS", words)
    df = spark.range(1300).selectExpr("nullif(id % 1100, 0) AS key", "id")
    unique_rows, candidate_rows = map(
        rows, key_filter.split_duplicate_candidates(df, ["key"])
    )
    assert len(unique_rows) in alone_count and all(key >= 200 for key, _ in unique_rows)
    assert_same_rows(unique_rows + candidate_rows, df.collect())


def test_hot_key_is_not_shuffled_to_single_partition(spark, monkeypatch):
    monkeypatch.setattr(key_filter, "ROWS_PER_TASK", 10)
    _, candidates_df = key_filter.split_duplicate_candidates(
        spark.range(0, 100, 1, 4).selectExpr("id DIV 100 AS key"), ["key"]
    )
    assert Counter(rows(candidates_df, "spark_partition_id()")) == {
        (partition_id,): 25 for partition_id in range(4)
    }


def test_unsorted_write_inherits_session_config_without_mutating_it(spark, configured):
    max_writers_key = "spark.sql.maxConcurrentOutputFileWriters"
    time_zone_key = "spark.sql.session.timeZone"
    with configured({time_zone_key: "Asia/Tokyo"}):
        write_session = storage.without_write_sort(spark.range(3)).sparkSession
    assert write_session.conf.get(time_zone_key) == "Asia/Tokyo"
    assert (
        int(write_session.conf.get(max_writers_key))
        > int(spark.conf.get(max_writers_key))
        == 0
    )


def test_daily_labor_cost(spark, mess, messy_dir, monkeypatch):
    monkeypatch.setattr(keyed_table, "MAX_BROADCAST_KEYS", 0)
    with sorted_rows("shift_id", cleaning) as row_counts:
        assert_matches_reference(
            streams.stream_daily_labor_cost(spark, messy_dir),
            messy_dir,
            "stream_daily_labor_cost",
        )
    assert 0 < sum(row_counts) < len(mess["shifts"])


APPROXIMATE_QUERIES = [
    analyses.approx_staff_headcount,
    analyses.approx_shift_cost_quantiles,
    predictions.labor_hours_forecast,
]


@pytest.mark.parametrize("query", APPROXIMATE_QUERIES, ids=lambda query: query.__name__)
def test_approximate_query_matches_small_table_plan(
    spark, mess, messy_dir, monkeypatch, query
):
    with sorting_only_repeated_shifts(mess):
        large_plan_rows = query(spark, messy_dir).collect()
    monkeypatch.setattr(sizing, "LARGE_INPUT_BYTES", 1 << 30)
    assert large_plan_rows
    assert_same_rows(large_plan_rows, query(spark, messy_dir).collect())


QUERIES_WITH_REFERENCE = [
    tables.fact_labor,
    analyses.labor_cost_restatement,
    analyses.staff_turnover,
    analyses.weekly_overtime,
    tables.silver_shifts,
    tables.dim_employee,
    validation.check_foreign_keys,
    validation.unresolved_references,
    validation.check_key_uniqueness,
]


@pytest.mark.parametrize(
    "query", QUERIES_WITH_REFERENCE, ids=lambda query: query.__name__
)
def test_shift_query_matches_reference(spark, mess, messy_dir, query):
    with sorting_only_repeated_shifts(mess):
        assert_matches_reference(query(spark, messy_dir), messy_dir, query.__name__)


def test_sorts_only_shifts_on_latest_date_per_employee(spark):
    shifts_df = spark.range(100).selectExpr(
        "string(100 + id) AS shift_id",
        "if(id < 97, 'dated', 'undated') AS employee_id",
        "if(id < 97, date_add(DATE'2024-01-01', int(id DIV 5)), NULL) AS shift_date",
        "string(id) AS role",
        "'C1' AS community_id",
    )
    with sorted_rows("employee_id", entities) as row_counts:
        assert rows(entities.employees(shifts_df)) == [
            ("dated", "96", "C1"),
            ("undated", "99", "C1"),
        ]
    assert row_counts == [5]


def test_sorts_only_duplicate_monthly_snapshots(spark, messy_dir, monkeypatch):
    snapshots_df = FeedModel.from_parquet(spark, messy_dir).silver.snapshots()
    with sorted_rows("resident_id", entities) as row_counts:
        monthly_rows = entities.scored_snapshots(snapshots_df).collect()
    assert any(row.copies == 1 for row in monthly_rows)
    assert row_counts == [sum(row.copies for row in monthly_rows if row.copies > 1)]
    monkeypatch.setattr(sizing, "LARGE_INPUT_BYTES", 1 << 30)
    assert_same_rows(monthly_rows, entities.scored_snapshots(snapshots_df).collect())


def test_streaming_input_is_never_treated_as_large(spark, tmp_path):
    assert not sizing.is_large(
        spark.readStream.schema("id long").parquet(str(tmp_path))
    )


def test_sorts_only_latest_month_per_resident_once(spark, messy_dir):
    model = FeedModel.from_parquet(spark, messy_dir)
    names = ["dim_resident", "dim_resident_care_level", "dim_unit"]
    with sorted_rows("resident_id", entities) as row_counts:
        star = build_star(model, names)
    (row_count,) = row_counts
    assert (
        star["dim_resident"].count()
        <= row_count
        < model.silver.snapshots().dropna(subset="resident_id").count()
    )
    for name in names:
        assert_matches_reference(star[name], messy_dir, name)


def assert_task_sizes_bounded(df):
    for config_key in (
        "spark.sql.files.maxPartitionBytes",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes",
    ):
        assert df.sparkSession.conf.get(config_key) == str(sizing.TASK_BYTES)


def test_task_size_stays_bounded_as_table_grows(spark, tmp_path, monkeypatch):
    def get_max_keys_per_partition(num_files: int) -> int:
        keys_df = session.range(0, 5000 * num_files, 1, num_files).selectExpr(
            "xxhash64(id) AS key"
        )
        stored_df = storage.write_table(keys_df, str(tmp_path / str(num_files)))
        key_counts_df = sizing.with_bounded_task_size(stored_df).groupBy("key").count()
        partition_sizes = Counter(rows(key_counts_df, "spark_partition_id()"))
        assert partition_sizes.total() == 5000 * num_files
        return max(partition_sizes.values())

    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.minPartitionSize", "1k")
    monkeypatch.setattr(sizing, "TASK_BYTES", 64 << 10)
    assert get_max_keys_per_partition(24) < 2 * get_max_keys_per_partition(4)


def test_explicit_partition_size_config_is_preserved(spark):
    session = spark.newSession()
    config_key = "spark.sql.files.maxPartitionBytes"
    session.conf.set(config_key, "1m")
    assert (
        sizing.with_bounded_task_size(session.range(3)).sparkSession.conf.get(
            config_key
        )
        == "1m"
    )


def test_approx_staff_headcount_bounds_task_size(spark, messy_dir):
    assert_task_sizes_bounded(
        analyses.approx_staff_headcount(spark.newSession(), messy_dir)
    )


def test_large_feed_is_read_in_bounded_splits(spark, messy_dir, tmp_path, monkeypatch):
    session = spark.newSession()
    session.read.parquet(f"{messy_dir}/shifts.parquet").repartition(16).write.parquet(
        f"{tmp_path}/shifts.parquet"
    )
    monkeypatch.setattr(
        sizing,
        "TASK_BYTES",
        max(file.stat().st_size for file in tmp_path.glob("*/part-*")),
    )
    shifts_df = Landed.from_parquet(session, str(tmp_path)).table("shifts")
    assert shifts_df.sparkSession is session
    assert len(set(rows(shifts_df, "spark_partition_id()"))) == 16


@pytest.fixture
def written(monkeypatch):
    """Capture the DataFrames written to Parquet during the test, in write order."""
    written_dfs = []
    original_parquet = DataFrameWriter.parquet

    def parquet_spy(writer, path):
        written_dfs.append(writer._df)
        original_parquet(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", parquet_spy)
    return written_dfs


def test_fact_labor_files_are_sorted_by_community_without_rebalance(
    spark, messy_dir, written
):
    fact_df = tables.fact_labor(spark.newSession(), messy_dir)
    assert (
        "Rebalance" not in written[-1]._jdf.queryExecution().optimizedPlan().toString()
    )
    assert_task_sizes_bounded(written[-1])
    stored_rows = fact_df.selectExpr(
        "input_file_name() AS file", "community_key"
    ).collect()
    assert stored_rows and all(
        row <= next_row
        for row, next_row in pairwise(stored_rows)
        if row.file == next_row.file
    )


def test_approx_shift_cost_quantiles_bounds_task_size(spark, messy_dir):
    assert_task_sizes_bounded(
        analyses.approx_shift_cost_quantiles(spark.newSession(), messy_dir)
    )


def test_staff_turnover_bounds_task_size(spark, messy_dir):
    assert_task_sizes_bounded(analyses.staff_turnover(spark.newSession(), messy_dir))


def test_daily_hours_aggregation_bounds_task_size(spark, messy_dir, written):
    predictions.labor_hours_forecast(spark.newSession(), messy_dir)
    assert_task_sizes_bounded(written[-1])


def test_weekly_overtime_bounds_task_size(spark, messy_dir):
    assert_task_sizes_bounded(analyses.weekly_overtime(spark.newSession(), messy_dir))


def test_shift_deduplication_bounds_task_size(spark, messy_dir, written):
    tables.silver_shifts(spark.newSession(), messy_dir)
    duplicates_df, cleaned_df = written
    assert_task_sizes_bounded(duplicates_df)
    assert_task_sizes_bounded(cleaned_df)


def test_resident_days_built_for_checks_are_not_repartitioned_by_month(
    spark, messy_dir
):
    days_df = build_star(
        FeedModel.from_parquet(spark, messy_dir), ["fact_resident_day"]
    )["fact_resident_day"]
    assert (
        "hashpartitioning(month"
        not in days_df._jdf.queryExecution().executedPlan().toString()
    )
    assert_matches_reference(days_df, messy_dir, "fact_resident_day")


def test_sorts_only_duplicate_daily_unit_snapshots(spark, messy_dir):
    with sorted_rows("unit_id", cleaning) as row_counts:
        validated_df = cleaning.deduplicate_and_validate(
            Landed.from_parquet(spark, messy_dir), UNIT_SNAPSHOTS
        )
    version_counts = [count for count, in rows(validated_df, "copies")]
    assert 1 in version_counts and row_counts == [
        sum(count for count in version_counts if count > 1)
    ]
    assert_matches_reference(
        tables.silver_units(spark, messy_dir), messy_dir, "silver_units"
    )
