"""Detect duplicate lead ids in a stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hearthmart.feeds import LEADS
from hearthmart.functions.sql import exprs, comma_separated, union_all
from hearthmart.layers import cleaning
from hearthmart.operators.joins import skew_join
from hearthmart.sources.keyed_table import AppendOnlyTable, KeyedTable
from hearthmart.sources.storage import staged
from hearthmart.streaming.job import StreamJob


class LeadCollisions(StreamJob):
    """Accepts a lead while its id is unique. Once a duplicate arrives, all rows with that id are quarantined.

    Each id has one stored row, which holds the lead until it is quarantined. The quarantine table is
    append-only, so the cost of a batch doesn't depend on how many rows a duplicate id already has.
    """

    input_table = LEADS.name

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        self._ids = KeyedTable(spark, f"{root}/ids", ["lead_id"])
        self._quarantine = AppendOnlyTable(spark, f"{root}/quarantine")

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        dfs = [batch_df.selectExpr("lead_id", "struct(*) AS lead")]
        if self._ids.exists():
            dfs.append(self._ids.read(keys=batch_df))
        with staged(union_all(dfs)) as leads:
            ids = leads.groupBy("lead_id").agg(
                *exprs("if(count(*) = 1, first(lead), NULL) AS lead")
            )
            duplicates = skew_join(
                leads, ids.filter("lead IS NULL").drop("lead"), ["lead_id"]
            ).filter("lead IS NOT NULL")
            reason_expr = f"'{cleaning.DUPLICATE_LEAD_ID.reason}' AS reject_reason"
            self._quarantine.append(
                duplicates.selectExpr("lead.*", reason_expr), batch_id
            )
            self._ids.upsert(ids, batch_id)

    def accepted(self) -> DataFrame:
        return self._ids.read().filter("lead IS NOT NULL").select("lead.*")

    def quarantined(self) -> DataFrame:
        return self._quarantine.read()

    def result(self) -> DataFrame:
        """Summarize each duplicate id: its row count, its source files, and whether its rows conflict."""
        lead_struct = f"struct({comma_separated(LEADS.columns)})"
        aggregations = exprs(
            "count(*) AS row_count",
            "count(DISTINCT source_file) AS file_count",
            "min(source_file) AS first_file",
            "max(source_file) AS last_file",
            f"min({lead_struct}) <> max({lead_struct}) AS is_conflicting",
        )
        return self.quarantined().groupBy("lead_id").agg(*aggregations)
