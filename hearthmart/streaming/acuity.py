"""Maintain alerts for acuity increases from a stream of resident snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame

from hearthmart.analytics.measures import find_acuity_increases
from hearthmart.feeds import RESIDENT_SNAPSHOTS
from hearthmart.layers import cleaning, entities
from hearthmart.sources.keyed_table import KeyedTable
from hearthmart.streaming.job import StreamJob


class AcuityAlerts(StreamJob):
    """Tracks each month's latest reading in streaming state and recomputes alerts for residents with a new reading."""

    input_table = RESIDENT_SNAPSHOTS.name

    def __init__(self, root: str, communities: DataFrame):
        super().__init__(communities.sparkSession, root)
        self.communities = communities
        self._readings = KeyedTable(
            self.spark, f"{root}/readings", ["resident_id", "snapshot_date"]
        )
        self._alerts = KeyedTable(self.spark, f"{root}/alerts", ["resident_id"])

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return entities.acuity_readings(
            cleaning.filter_known_community_snapshots(stream_df, self.communities)
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        resident_ids = self._readings.upsert(batch_df).select("resident_id")
        self._alerts.replace(
            resident_ids, find_acuity_increases(self._readings.read(keys=resident_ids))
        )

    def result(self) -> DataFrame:
        return self._alerts.read()
