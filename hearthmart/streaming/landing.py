"""Ingest export files into the bronze layer as they are delivered."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hearthmart.layers.bronze import Bronze
from hearthmart.streaming.job import StreamJob


class FileLanding(StreamJob):
    """Keeps the raw tables and their manifest in sync with each file's latest delivery with non-null content."""

    input_table = "export_files"

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        self.bronze = Bronze(spark, f"{root}/bronze")

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self.bronze.land_deliveries(batch_df)

    def result(self) -> DataFrame:
        return self.bronze.manifest().select(
            "file_name", "feed", "delivery_id", "content_hash", "row_count"
        )
