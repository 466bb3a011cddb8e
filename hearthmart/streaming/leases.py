"""Maintain a table of the latest lease records from a stream of lease exports."""

from __future__ import annotations

from pyspark.sql import DataFrame

from hearthmart.feeds import LEASES
from hearthmart.layers import cleaning
from hearthmart.plans.cleaned_table import with_layer
from hearthmart.sources.keyed_table import KeyedTable
from hearthmart.streaming.job import StreamJob


class LeaseUpsert(StreamJob):
    """Upserts each lease's latest record. Streaming state tracks it, so a batch never has to read the stored table."""

    input_table = LEASES.name

    def __init__(self, root: str, communities: DataFrame):
        super().__init__(communities.sparkSession, root)
        self.communities = communities
        self._leases = KeyedTable(self.spark, f"{root}/leases", ["lease_id"])

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return cleaning.get_latest_records(
            cleaning.select_raw_columns(stream_df, LEASES), LEASES
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self._leases.upsert(with_layer(batch_df, LEASES, self.communities))

    def result(self) -> DataFrame:
        return (
            self._leases.read()
            .filter("layer = 'silver'")
            .selectExpr(*LEASES.columns, "copies AS rows_seen")
        )

    def quarantined(self) -> DataFrame:
        """Return the leases whose latest record references an unknown community."""
        return self._leases.read().filter("layer = 'rejects'").drop("layer")
