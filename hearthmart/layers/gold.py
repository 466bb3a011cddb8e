"""Gold layer: build the star schema from the silver layer.

Surrogate keys are dense and ordered by natural key, so the same input always produces
the same keys. They are reassigned on every build and must not be persisted outside the warehouse.
"""

from __future__ import annotations

from collections.abc import Iterable
from operator import attrgetter

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from hearthmart.feeds import SHIFTS
from hearthmart.functions.dates import Period, month_of
from hearthmart.layers import entities
from hearthmart.layers.model import FeedModel
from hearthmart.layers.star import Star, Tables, get_key_mapping, read_star_table
from hearthmart.layers.star_schema import DIMENSIONS, TABLES
from hearthmart.operators import spans
from hearthmart.operators.ordering import with_row_number
from hearthmart.operators.sizing import (
    with_bounded_task_size,
    is_large,
    spread,
    get_task_count,
)
from hearthmart.session import once, map_concurrently
from hearthmart.sources.storage import materialize, without_write_sort

# Model accessors for each star table's rows before surrogate keys are added, and for a dimension's natural keys only.
_TABLE_GETTERS = {
    "dim_community": attrgetter("communities"),
    "dim_resident": attrgetter("residents"),
    "dim_resident_care_level": attrgetter("care_versions"),
    "dim_unit": attrgetter("units"),
    "dim_employee": attrgetter("employees"),
    "fact_acuity_snapshot": attrgetter("acuity_readings"),
    "fact_lease": attrgetter("leases"),
    "fact_labor": attrgetter("shifts"),
    "fact_incident": attrgetter("incidents"),
    "fact_review": attrgetter("reviews"),
    "fact_lead": attrgetter("leads"),
}
_NATURAL_KEY_GETTERS = {
    "dim_resident": attrgetter("resident_ids"),
    "dim_unit": attrgetter("unit_ids"),
    "dim_employee": attrgetter("employee_ids"),
}

# Resident-days are skewed toward roughly this many recent months, which must be salted to keep all tasks busy.
_BUSY_MONTHS = 16
_WRITE_SORT_COLUMNS = ("month", "community_key")


def build_star(model: FeedModel, table_names: Iterable[str] = TABLES) -> Star:
    """Build the named tables as lazy DataFrames, for callers that read them only once."""
    builder = _StarBuilder(model, set(table_names), folder=None)
    return Star(
        model.spark,
        map_concurrently(model.spark, builder.plan, builder.wanted).__getitem__,
    )


def write_star(
    model: FeedModel, folder: str, table_names: Iterable[str] = TABLES
) -> dict[str, int]:
    """Write the named tables under ``folder`` for ``Star.open`` to read, and return their row counts.

    All writes start concurrently; each waits only for its source feeds and the dimensions it references.
    """
    builder = _StarBuilder(model, set(table_names), folder)
    return map_concurrently(
        model.spark,
        builder.written,
        (name for name in TABLES if name in builder.wanted),
    )


def build_tables_without_keys(model: FeedModel, table_names: Iterable[str]) -> Tables:
    """Build the named star tables without surrogate keys, for callers that only need the other columns."""
    return {name: _TABLE_GETTERS[name](model) for name in table_names}


def build_date_dimension(spark: SparkSession, period: Period) -> DataFrame:
    """Return one row per day of the period, with its calendar attributes."""
    return spans.explode_by_day(
        spans.with_period_bounds(spark.range(0, 1, 1, 1), period)
    ).selectExpr(
        "date",
        "year(date) AS year",
        "month(date) AS month",
        "day(date) AS day",
        "date_format(date, 'MMMM') AS month_name",
        "quarter(date) AS quarter",
        "date_format(date, 'EEEE') AS day_of_week",
    )


class _StarBuilder:
    """Builds the requested tables, generating each dimension's surrogate keys once and reusing them across tables."""

    def __init__(self, model: FeedModel, table_names: set[str], folder: str | None):
        self.model = model
        self.wanted = table_names
        self.folder = folder
        self.written = once(self._write)
        self.dimension = once(self._store_dimension)
        if table_names & {"fact_labor", "dim_employee"} and not model.silver.is_stored(
            SHIFTS
        ):
            # Each of these tables reads the largest feed twice, so materialize it to clean it only once.
            model.shifts = materialize(
                with_bounded_task_size(model.shifts.drop("source_file"))
            )

    def plan(self, name: str) -> DataFrame:
        """Return the table cast to its declared types, with a ``month`` column if it is partitioned by month."""
        if name == "dim_date":
            return _cast_to_schema(
                build_date_dimension(self.model.spark, self.model.period), name
            )
        if name in DIMENSIONS:
            return (
                self._with_keys(self._numbered(name), name)
                if self.folder
                else self.dimension(name)
            )
        return (
            self._resident_days()
            if name == "fact_resident_day"
            else self._with_keys(_TABLE_GETTERS[name](self.model), name)
        )

    def _write(self, name: str) -> int:
        df, observation = self.plan(name), Observation()
        row_count = F.count("*").alias("rows")
        if name == "fact_labor":
            # A large table produces full-size files without a shuffle by month, so it is only sorted within partitions.
            partitioned_df = (
                with_bounded_task_size(df)
                if is_large(df)
                else df.hint("rebalance", "month")
            )
            df = partitioned_df.observe(observation, row_count).sortWithinPartitions(
                *_WRITE_SORT_COLUMNS
            )
        else:
            df = (without_write_sort(df) if TABLES[name].month_of else df).observe(
                observation, row_count
            )
        df.write.partitionBy(*TABLES[name].partition_columns).parquet(
            f"{self.folder}/{name}"
        )
        return observation.get["rows"]

    def _store_dimension(self, name: str) -> DataFrame:
        """Materialize the dimension with its surrogate keys. Its attributes are omitted if no table needs them."""
        if name in self.wanted and self.folder:
            self.written(name)
            return read_star_table(self.model.spark, self.folder, name)
        return materialize(
            self._with_keys(self._numbered(name), name)
            if name in self.wanted
            else self._numbered(name)
        )

    def _numbered(self, name: str) -> DataFrame:
        table = DIMENSIONS[name]
        needs_attributes = name in self.wanted or (
            name == "dim_resident" and "fact_resident_day" in self.wanted
        )
        df = (
            _TABLE_GETTERS
            if needs_attributes or name not in _NATURAL_KEY_GETTERS
            else _NATURAL_KEY_GETTERS
        )[name](self.model)
        order_by = (
            ["resident_id", "version_no"]
            if name == "dim_resident_care_level"
            else table.natural_key
        )
        return with_row_number(df, order_by, *table.primary_key)

    def _referred_to(self, name: str) -> Tables:
        return map_concurrently(
            self.model.spark, self.dimension, TABLES[name].references.values()
        )

    def _with_keys(self, df: DataFrame, name: str) -> DataFrame:
        dimensions = self._referred_to(name)
        for key_column, dimension in TABLES[name].references.items():
            df = _with_surrogate_key(df, key_column, dimension, dimensions)
        return _cast_to_schema(df, name)

    def _resident_days(self) -> DataFrame:
        """Build ``fact_resident_day``. Shuffle spans before exploding to days; repartition by month only for writes."""
        dimensions = self._referred_to("fact_resident_day")
        num_partitions = get_task_count(self.model.spark)
        residents = dimensions["dim_resident"]
        if "dim_resident" not in self.wanted:
            residents = _with_surrogate_key(
                residents, "community_key", "dim_community", dimensions
            )
        stays = entities.stays(
            residents, self.model.period, keep=["resident_key", "community_key"]
        )
        care_spans = entities.care_spells(
            stays, dimensions["dim_resident_care_level"], "resident_care_level_key"
        )
        care_spans = care_spans.selectExpr(
            *TABLES["fact_resident_day"].references, "first_date", "last_date"
        )
        if self.folder:
            salt = F.col("resident_key") % -(-num_partitions // _BUSY_MONTHS)
            monthly_spans = (
                spans.split_by_month(care_spans)
                .repartition(num_partitions, "month", salt)
                .sortWithinPartitions(*_WRITE_SORT_COLUMNS)
            )
        else:
            monthly_spans = spans.split_by_month(spread(care_spans, "resident_key"))
        daily_df = spans.explode_by_day(monthly_spans)
        return daily_df.selectExpr(*TABLES["fact_resident_day"].types, "month")


def _cast_to_schema(df: DataFrame, name: str) -> DataFrame:
    table = TABLES[name]
    partition_exprs = [f"{month_of(table.month_of)} AS month"] if table.month_of else []
    return df.selectExpr(
        *(
            f"CAST({column} AS {data_type}) AS {column}"
            for column, data_type in table.types.items()
        ),
        *partition_exprs,
    )


def _with_surrogate_key(
    df: DataFrame, key_column: str, dimension: str, dimensions: Tables
) -> DataFrame:
    """Add the dimension's surrogate key as ``key_column``. Unmatched rows are kept with a null key."""
    (id_column,) = DIMENSIONS[dimension].natural_key
    return df.join(
        get_key_mapping(dimension, dimensions[dimension]).toDF(key_column, id_column),
        id_column,
        "left",
    )
