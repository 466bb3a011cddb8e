"""Check that streaming jobs recover from a mid-batch crash without losing or duplicating rows."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from hearthmart.sources.keyed_table import KeyedTable
from hearthmart.sources.landed import Landed
from hearthmart.streaming.acuity import AcuityAlerts
from hearthmart.streaming.leads import LeadCollisions
from hearthmart.streaming.leases import LeaseUpsert
from hearthmart.streaming.rollups import DailyLaborCost, IncidentWindows
from tests.compare import (
    assert_matches_reference,
    assert_same_rows,
    query_reference,
    rows,
)


@pytest.fixture
def communities(spark, messy_dir):
    return Landed.from_parquet(spark, messy_dir).communities


@pytest.fixture
def run_with_crash(messy_dir, tmp_path, monkeypatch):
    """Run a job on its input in two batches, crash it after `writes` upserts of the second, then restart it."""
    original_upsert = KeyedTable.upsert

    def run(job, writes: int = 1):
        upsert_results = []

        def upsert_then_crash(*args, **kwargs):
            upsert_results.append(original_upsert(*args, **kwargs))
            if len(upsert_results) == writes:
                raise OSError("made-up crash")
            return upsert_results[-1]

        input_dir = tmp_path / "inbox"
        input_dir.mkdir()
        table = pq.read_table(f"{messy_dir}/{job.input_table}.parquet")
        pq.write_table(table[: len(table) // 2], input_dir / "first.parquet")
        job.catch_up(str(input_dir))
        pq.write_table(table[len(table) // 2 :], input_dir / "second.parquet")
        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="made-up crash"
        ):
            patch.setattr(KeyedTable, "upsert", upsert_then_crash)
            job.catch_up(str(input_dir))
        job.catch_up(str(input_dir))
        return job

    return run


def get_expected_rejects(data_dir: str, feed: str, reason_prefix: str) -> list[tuple]:
    query = f"SELECT record_id, source_file FROM result WHERE feed = '{feed}' AND reject_reason LIKE '{reason_prefix}%'"
    return query_reference(data_dir, "quarantine_rejects", query)


def test_lease_upsert_recovers_from_crash(
    run_with_crash, communities, messy_dir, tmp_path
):
    job = run_with_crash(LeaseUpsert(str(tmp_path / "job"), communities))
    assert_matches_reference(job.result(), messy_dir, "stream_lease_upsert")
    assert_same_rows(
        rows(job.quarantined(), "lease_id", "source_file"),
        get_expected_rejects(messy_dir, "leases", "unknown"),
    )
    assert "RocksDB" in (tmp_path / "job/checkpoint/offsets/0").read_text()


def test_daily_labor_cost_recovers_from_crash(
    run_with_crash, communities, messy_dir, tmp_path
):
    job = run_with_crash(DailyLaborCost(str(tmp_path / "job"), communities))
    assert_matches_reference(job.result(), messy_dir, "stream_daily_labor_cost")
    assert_matches_reference(job.records.cleaned(), messy_dir, "silver_shifts")


def test_incident_windows_recovers_from_crash(
    run_with_crash, communities, messy_dir, tmp_path
):
    job = run_with_crash(IncidentWindows(str(tmp_path / "job"), communities), writes=2)
    assert_matches_reference(job.result(), messy_dir, "stream_incident_windows")


def test_acuity_alerts_recovers_from_crash(
    run_with_crash, communities, messy_dir, tmp_path
):
    job = run_with_crash(AcuityAlerts(str(tmp_path / "job"), communities))
    assert_matches_reference(job.result(), messy_dir, "stream_acuity_alerts")


def test_lead_collisions_recovers_from_crash(
    spark, run_with_crash, mess, messy_dir, tmp_path
):
    job = run_with_crash(LeadCollisions(spark, str(tmp_path / "job")))
    assert_matches_reference(job.result(), messy_dir, "stream_lead_collisions")
    expected_rejects = get_expected_rejects(messy_dir, "leads", "duplicate")
    assert_same_rows(
        rows(job.quarantined(), "lead_id", "source_file"), expected_rejects
    )
    assert job.accepted().count() == len(mess["leads"]) - len(expected_rejects)


def test_hot_lead_id_rows_are_written_once(spark, messy_dir, tmp_path):
    job = LeadCollisions(spark, str(tmp_path))
    leads_df = Landed.from_parquet(spark, messy_dir).table("leads")
    hot_key_df = leads_df.filter("lead_id = 'P0'")
    for batch_id in range(3):
        job.apply(hot_key_df, batch_id)
    rows_written = sum(
        pq.read_metadata(file).num_rows for file in tmp_path.rglob("*.parquet")
    )
    assert job.quarantined().count() == 3 * hot_key_df.count() == rows_written - 3


def test_stateful_stream_writes_one_file_per_bucket(communities, messy_dir, tmp_path):
    job = AcuityAlerts(str(tmp_path / "job"), communities)
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    pq.write_table(
        pq.read_table(f"{messy_dir}/{job.input_table}.parquet"),
        input_dir / "all.parquet",
    )
    job.catch_up(str(input_dir))
    assert {
        len(list(bucket_dir.glob("*.parquet")))
        for bucket_dir in (tmp_path / "job/readings").rglob("bucket=*")
    } == {1}
