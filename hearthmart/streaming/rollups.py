"""Incremental aggregates over streams in which a correction replaces an earlier row.

Streaming aggregations don't support retractions, so each batch is first upserted into the feed's
cleaned table, which returns the before and after image of every changed record. The totals are then
updated by subtracting the old values and adding the new ones.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from hearthmart.feeds import INCIDENTS, SHIFTS
from hearthmart.functions.arithmetic import to_decimal
from hearthmart.functions.dates import week_start
from hearthmart.functions.sql import exprs, inline_rows, union_all
from hearthmart.plans.cleaned_table import CleanedTable
from hearthmart.sources.keyed_table import KeyedTable
from hearthmart.streaming.job import StreamJob

WEEKS_PER_PERIOD = 4


class StoredTotals:
    """Running sums by ``group_cols``. The first of ``sum_cols`` counts records; a group is deleted when it is zero."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        group_cols: Sequence[str],
        sum_cols: Sequence[str],
    ):
        self._table = KeyedTable(spark, root, group_cols)
        self._group = group_cols
        self._amounts = sum_cols

    def add(self, deltas: DataFrame, batch_id: int) -> DataFrame:
        """Apply signed deltas once per batch. Return the affected groups, with net deltas in ``added_<column>``."""
        dtypes = dict(deltas.dtypes)
        dfs = [deltas.selectExpr(*self._group, *self._amounts, "true AS is_added")]
        if self._table.exists():
            dfs.append(
                self._table.read(keys=deltas).select(*self._group, *self._amounts)
            )
        sum_exprs = (
            f"CAST(coalesce(sum({column}) FILTER (WHERE {condition}), 0) AS {dtypes[column]}) AS {prefix}{column}"
            for column in self._amounts
            for prefix, condition in (("", "true"), ("added_", "is_added"))
        )
        totals = union_all(dfs).groupBy(*self._group).agg(*exprs(*sum_exprs))
        return self._table.upsert(
            totals.selectExpr("*", f"{self._amounts[0]} = 0 AS is_deleted"), batch_id
        )

    def read(self) -> DataFrame:
        return self._table.read().select(*self._group, *self._amounts)


def _to_signed_deltas(changes: DataFrame) -> DataFrame:
    """Explode each change into its before image (``sign`` -1) and after image (+1). A missing image is all null."""
    images_expr = inline_rows(
        "-1L AS sign, before AS record", "1L AS sign, after AS record"
    )
    return changes.selectExpr(images_expr).select("sign", "record.*")


class DailyLaborCost(StreamJob):
    """Shifts, hours and labor cost per community and day. Sums use decimals so that retractions are exact."""

    input_table = SHIFTS.name

    def __init__(self, root: str, communities: DataFrame):
        super().__init__(communities.sparkSession, root)
        self.records = CleanedTable(f"{root}/shifts", SHIFTS, communities)
        self._days = StoredTotals(
            self.spark,
            f"{root}/days",
            ["community_id", "shift_date"],
            ["shift_count", "hours", "cost"],
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        shifts = _to_signed_deltas(self.records.merge(batch_df, batch_id)).filter(
            "shift_date IS NOT NULL"
        )
        deltas = shifts.selectExpr(
            "*",
            "sign AS shift_count",
            f"{to_decimal('sign * hours_worked')} AS hours",
            f"{to_decimal('sign * hours_worked * hourly_rate')} AS cost",
        )
        self._days.add(deltas, batch_id)

    def result(self) -> DataFrame:
        return self._days.read().selectExpr(
            "community_id",
            "shift_date",
            "shift_count",
            "double(hours) AS total_hours",
            "double(cost) AS labor_cost",
        )


class IncidentWindows(StreamJob):
    """Incident counts per community over four-week sliding windows that start every Monday.

    Distinct resident counts aren't additive, so incidents are first counted per resident. A window's resident
    count is incremented when a resident's count becomes positive and decremented when it returns to zero.
    """

    input_table = INCIDENTS.name

    def __init__(self, root: str, communities: DataFrame):
        super().__init__(communities.sparkSession, root)
        period_key = ["community_id", "period_start"]
        count_cols = ["incident_count", "severe_count"]
        self.records = CleanedTable(f"{root}/incidents", INCIDENTS, communities)
        self._residents = StoredTotals(
            self.spark, f"{root}/residents", [*period_key, "resident_id"], count_cols
        )
        self._periods = StoredTotals(
            self.spark, f"{root}/periods", period_key, [*count_cols, "resident_count"]
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        incident_deltas = (
            _to_signed_deltas(self.records.merge(batch_df, batch_id))
            .filter("incident_date IS NOT NULL")
            .selectExpr(
                "*", f"explode(sequence(0, {WEEKS_PER_PERIOD - 1})) AS weeks_back"
            )
            .selectExpr(
                "*",
                f"date_sub({week_start('incident_date')}, 7 * weeks_back) AS period_start",
                "sign AS incident_count",
                "if(severity IN (4, 5), sign, 0) AS severe_count",
            )
        )
        resident_delta_expr = (
            "bigint(incident_count > 0) - bigint(incident_count > added_incident_count)"
        )
        period_deltas = self._residents.add(incident_deltas, batch_id).selectExpr(
            "community_id",
            "period_start",
            f"if(resident_id IS NULL, 0, {resident_delta_expr}) AS resident_count",
            "added_incident_count AS incident_count",
            "added_severe_count AS severe_count",
        )
        self._periods.add(period_deltas, batch_id)

    def result(self) -> DataFrame:
        return self._periods.read()
