"""Queries that backfill each streaming job from its input table in multiple batches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hearthmart.sources.landed import Landed, read_input
from hearthmart.sources.storage import make_scratch_folder
from hearthmart.streaming.acuity import AcuityAlerts
from hearthmart.streaming.job import StreamJob
from hearthmart.streaming.landing import FileLanding
from hearthmart.streaming.leads import LeadCollisions
from hearthmart.streaming.leases import LeaseUpsert
from hearthmart.streaming.rollups import DailyLaborCost, IncidentWindows


def _read_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    return Landed.from_parquet(spark, data_dir).communities


def _replay_stream(
    job: StreamJob, data_dir: str, together: str = "source_file"
) -> DataFrame:
    return job.replay(read_input(job.spark, data_dir, job.input_table), together)


def stream_file_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest deliveries incrementally and return each file's landed delivery, hash and row count."""
    return _replay_stream(
        FileLanding(spark, make_scratch_folder(spark, "landing")),
        data_dir,
        together="delivery_id",
    )


def stream_lease_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert lease exports incrementally and return the current leases."""
    return _replay_stream(
        LeaseUpsert(
            make_scratch_folder(spark, "leases"), _read_communities(spark, data_dir)
        ),
        data_dir,
    )


def stream_daily_labor_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update daily labor totals incrementally, applying corrections, and return the totals."""
    return _replay_stream(
        DailyLaborCost(
            make_scratch_folder(spark, "labor"), _read_communities(spark, data_dir)
        ),
        data_dir,
    )


def stream_incident_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain incident counts over four-week sliding windows and return the counts."""
    return _replay_stream(
        IncidentWindows(
            make_scratch_folder(spark, "incidents"), _read_communities(spark, data_dir)
        ),
        data_dir,
    )


def stream_lead_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine leads as ID collisions are detected and return the colliding IDs."""
    return _replay_stream(
        LeadCollisions(spark, make_scratch_folder(spark, "leads")), data_dir
    )


def stream_acuity_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert, update and retract acuity alerts as snapshots arrive, and return the alerts."""
    return _replay_stream(
        AcuityAlerts(
            make_scratch_folder(spark, "acuity"), _read_communities(spark, data_dir)
        ),
        data_dir,
    )
