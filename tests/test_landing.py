"""Tests for CSV ingestion into the bronze layer and for delivery log audits."""

from __future__ import annotations

import hashlib
from collections import Counter
from datetime import datetime

import pytest

from hearthmart.feeds import FEEDS, LEADS, REVIEWS
from hearthmart.layers import bronze as bronze_module
from hearthmart.layers.bronze import Bronze, FeedIngestionMetrics
from hearthmart.queries import streams, validation
from hearthmart.sources import csv_files
from hearthmart.sources.storage import VersionStore
from tests import by_hand
from tests.compare import assert_same_rows, rows


@pytest.fixture
def exports(tmp_path):
    (tmp_path / "exports").mkdir()
    return tmp_path / "exports"


@pytest.fixture
def bronze(spark, tmp_path):
    return Bronze(spark, str(tmp_path / "bronze"))


def test_ingestion_uses_per_file_headers_and_preserves_raw_values(bronze, exports):
    long_text = "é" * 300_000
    (exports / "reviews_a.csv").write_bytes(
        b'\xef\xbb\xbf"review_id",review_text\r\n\r\n007," a,""b""\r\nc\n\\"\r\n'
    )
    (exports / "reviews_b.csv").write_text(
        f'wing,review_text,review_id\n"NA",{long_text},2\nEast, NA,3\nWest'
    )
    (exports / "reviews_c.csv").write_text("review_id")
    (exports / "Reviews_d.csv").write_text("review_id\n4\n")
    bronze.land_folder(str(exports), ingested_at=datetime(2025, 1, 2, 3))

    reviews_df = bronze.table(REVIEWS)
    expected = [
        ("007", ' a,"b"\r\nc\n\\', None),
        ("2", long_text, None),
        ("3", " NA", "East"),
        (None, None, "West"),
    ]
    assert_same_rows(rows(reviews_df, "review_id", "review_text", "wing"), expected)
    assert set(rows(reviews_df, "rating", "ingested_at")) == {
        (None, datetime(2025, 1, 2, 3))
    }
    expected_counts = {"reviews_a.csv": 1, "reviews_b.csv": 3, "reviews_c.csv": 0}
    assert dict(rows(bronze.manifest(), "file_name", "row_count")) == expected_counts


def test_incremental_ingestion_loads_only_new_and_revised_files(bronze, exports):
    for name in ("same", "revised", "emptied", "gone"):
        (exports / f"crm_{name}.csv").write_text(f"lead_id\n{name}\n")
    prefixes = {"leads": "crm"}
    assert bronze.land_folder(str(exports), prefixes=prefixes).feeds[
        "leads"
    ] == FeedIngestionMetrics(4, 0, 0, 4)

    (exports / "crm_revised.csv").write_text("lead_id,budget\nfirst,1\nsecond,2\n")
    (exports / "crm_emptied.csv").write_text("lead_id\n")
    (exports / "crm_gone.csv").unlink()
    second_run = bronze.land_folder(str(exports), prefixes=prefixes)
    assert second_run.feeds["leads"] == FeedIngestionMetrics(0, 2, 1, 2)
    assert [
        (a["feed"], a["files_affected"], a["severity"]) for a in second_run.anomalies
    ] == [("leads", 2, "high")]
    expected = [("first", "1"), ("second", "2"), ("gone", None), ("same", None)]
    assert_same_rows(rows(bronze.table(LEADS), "lead_id", "budget"), expected)

    files_before = set(bronze.table(LEADS).inputFiles())
    assert bronze.land_folder(str(exports), prefixes=prefixes).feeds[
        "leads"
    ] == FeedIngestionMetrics(0, 0, 3, 0)
    assert set(bronze.table(LEADS).inputFiles()) == files_before


def test_ingestion_failure_before_commit_leaves_no_rows(bronze, exports, monkeypatch):
    (exports / "leads_a.csv").write_text("lead_id\n1\n")
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(VersionStore, "commit", lambda *_, **__: 1 / 0)
        bronze.land_folder(str(exports))
    assert bronze.table(LEADS).count() == bronze.manifest().count() == 0
    bronze.land_folder(str(exports))
    assert rows(bronze.table(LEADS), "lead_id") == [("1",)]


def test_file_names_round_trip_without_path_traversal(spark, exports):
    file_names = ["../leads_up.csv", "_hidden.csv", ".dot.csv", "a b+%2F:*[é].csv"]
    files_df = spark.createDataFrame(
        [(name, b"x") for name in file_names], "file_name string, content binary"
    )
    csv_files.write_files(files_df, str(exports))
    assert len(list(exports.iterdir())) == len(file_names)
    assert {
        row.file_name for row in csv_files.list_csv_files(spark, str(exports)).collect()
    } == set(file_names)


@pytest.mark.parametrize("records_per_piece", [1, 7, 200])
def test_file_chunking_preserves_records(
    bronze, exports, monkeypatch, records_per_piece
):
    monkeypatch.setattr(bronze_module, "RECORDS_PER_PIECE", records_per_piece)
    body = 'a,"x\n""y""\r\n,\n"\n5" pipe,"\n"\r\n\n"é\n食",""""\n,"b"\n' * 20
    content = f'\ufeff\n"i\nd",text\n{body}last,one'.encode()
    (exports / "leads_a.csv").write_bytes(content)
    bronze.land_folder(str(exports))
    assert rows(bronze.manifest(), "content_hash", "row_count") == [
        (hashlib.sha256(content).hexdigest(), 81)
    ]
    expected = [
        (record.get("i\nd"), record["text"]) for record in by_hand.records(content)
    ]
    assert_same_rows(rows(bronze.table(LEADS), "`i\nd`", "text"), expected)


def test_every_header_name_becomes_a_column(bronze, exports):
    extra_columns = [f"extra_{n}" for n in range(1005)]
    (exports / "leads_a.csv").write_text(
        f"lead_id,Wing,{','.join(extra_columns)}\n1,East,{','.join(extra_columns)}\n"
    )
    bronze.land_folder(str(exports))
    (exports / "leads_b.csv").write_text(
        "lead_id,extra_1004,wing,source_file,a.b `c`\n2,last,West,mine,odd\n"
    )
    bronze.land_folder(str(exports))

    leads_df = bronze.table(LEADS)
    assert set(extra_columns) < set(leads_df.columns)
    assert rows(
        leads_df,
        "lead_id",
        "extra_1004",
        "Wing",
        "`wing#2`",
        "`source_file#2`",
        "`a.b ``c```",
    ) == [
        ("1", "extra_1004", "East", None, None, None),
        ("2", "last", None, "West", "mine", "odd"),
    ]
    fields = rows(bronze.fields(), "record_id", "column_name", "value")
    assert len(fields) == 1007 + 5 and {
        ("2", "wing", "West"),
        ("2", "source_file", "mine"),
    } < set(fields)


def test_compaction_does_not_restore_superseded_rows(bronze, exports, monkeypatch):
    monkeypatch.setattr(bronze_module, "MAX_LOADS", 2)
    for n in range(4):
        (exports / f"leads_{n}.csv").write_text(f"lead_id\n{n}\n")
        (exports / "leads_revised.csv").write_text(f"lead_id\nversion {min(n, 1)}\n")
        bronze.land_folder(str(exports))
    assert rows(bronze.table(LEADS), "lead_id") == [
        ("0",),
        ("1",),
        ("2",),
        ("3",),
        ("version 1",),
    ]
    assert (
        len(
            {
                file.rpartition("/")[0]
                for file in bronze.table(LEADS).inputFiles()
                if "load=" in file
            }
        )
        == 2
    )


def test_ingestion_does_not_use_python_workers(spark, bronze, exports, monkeypatch):
    (exports / "leads_a.csv").write_text("lead_id\n1\n")
    monkeypatch.setattr(spark.sparkContext, "pythonExec", "no-such-interpreter")
    bronze.land_folder(str(exports))
    assert rows(bronze.table(LEADS), "lead_id") == [("1",)]


def test_streaming_ingestion_keeps_latest_content_per_file(spark, mess, messy_dir):
    latest = {
        d["file_name"]: d
        for d in by_hand.sort_deliveries(mess["export_files"])
        if d["content"] is not None
    }
    expected = [
        (
            name,
            by_hand.find_feed(name).name,
            delivery["delivery_id"],
            hashlib.sha256(delivery["content"]).hexdigest(),
            len(by_hand.records(delivery["content"])),
        )
        for name, delivery in latest.items()
        if by_hand.find_feed(name)
    ]
    assert_same_rows(streams.stream_file_landing(spark, messy_dir).collect(), expected)


def test_revised_file_differences_compare_records_as_multisets(spark, mess, messy_dir):
    versions_by_file = {}
    for delivery in by_hand.sort_deliveries(mess["export_files"]):
        if delivery["content"] is not None and by_hand.find_feed(delivery["file_name"]):
            versions_by_file.setdefault(delivery["file_name"], []).append(
                by_hand.records(delivery["content"])
            )
    expected = []
    for name, versions in versions_by_file.items():
        id_column = by_hand.find_feed(name).id_column
        for record_id in {
            record.get(id_column) for record in versions[0] + versions[-1]
        }:
            before, after = (
                Counter(
                    frozenset(record.items())
                    for record in version
                    if record.get(id_column) == record_id
                )
                for version in (versions[0], versions[-1])
            )
            change_type = (
                "changed" if before and after else "removed" if before else "added"
            )
            expected += (
                [(name, record_id, change_type, before.total(), after.total())]
                if before != after
                else []
            )
    assert {row[2] for row in expected} == {"added", "removed", "changed"}
    assert_same_rows(
        validation.revised_file_differences(spark, messy_dir).collect(), expected
    )


def test_header_drift_reports_extra_missing_and_reordered_columns(
    spark, mess, messy_dir
):
    expected = []
    for name, content in by_hand.get_feed_files(mess["export_files"]).items():
        feed, header = by_hand.find_feed(name), by_hand.lines(content)[0]
        extra, missing = sorted(set(header) - set(feed.columns)), sorted(
            set(feed.columns) - set(header)
        )
        reordered = [c for c in header if c not in extra] != [
            c for c in feed.columns if c not in missing
        ]
        expected += (
            [(name, feed.name, ",".join(extra), ",".join(missing), reordered)]
            if header != feed.columns
            else []
        )
    assert_same_rows(
        validation.header_drift_report(spark, messy_dir).collect(), expected
    )
