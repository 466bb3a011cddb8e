from __future__ import annotations

import random
from collections import Counter
from pathlib import Path
from types import SimpleNamespace

import pytest

from hearthmart.feeds import SHIFTS
from hearthmart.sources import keyed_table, landed, storage
from hearthmart.sources.keyed_table import KeyedTable
from tests.compare import assert_same_rows, rows

SCHEMA = "id string, value int"


def get_input_dirs(df) -> set[Path]:
    return {Path(file).parent for file in df.inputFiles()}


def test_scratch_folder_is_under_configured_checkpoint_dir(spark):
    assert spark.conf.get("spark.checkpoint.dir") in storage.make_scratch_folder(
        spark, "anything"
    )


def test_cluster_without_checkpoint_dir_raises():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        storage.make_scratch_folder(
            SimpleNamespace(sparkContext=context, conf={}), "anything"
        )


def test_local_session_sets_checkpoint_dir_when_missing(spark):
    checkpoint_dirs = [None]
    context = SimpleNamespace(
        master="local[2]",
        getCheckpointDir=lambda: checkpoint_dirs[-1],
        setCheckpointDir=checkpoint_dirs.append,
    )
    session = SimpleNamespace(
        sparkContext=context, conf={}, _jvm=spark._jvm, _jsc=spark._jsc
    )
    assert all(
        checkpoint_dirs[-1] in path
        for path in [storage.make_scratch_folder(session, name) for name in "ab"]
    )


def test_staged_files_are_deleted_on_context_exit(spark):
    with storage.staged(spark.range(3)) as staged_df:
        files = staged_df.inputFiles()
        assert staged_df.count() == 3
    assert not any(storage.exists(spark, file) for file in files)


def test_version_store_ignores_uncommitted_versions(spark, tmp_path):
    store = storage.VersionStore(spark, str(tmp_path))
    assert store.latest() is None
    first = store.commit(store.begin(), rows=3)
    Path(store.begin().path).mkdir()
    assert store.latest() == first
    second = store.commit(store.begin(), rows=4)
    assert list(store.newest_first()) == [second, first]
    assert (second.number, second.note) == (2, {"rows": 4})


def test_latest_version_lookup_does_not_list_history(spark, tmp_path, monkeypatch):
    store = storage.VersionStore(spark, str(tmp_path))
    for _ in range(100):
        latest_version = store.commit(store.begin())
    exists_calls, original_exists = [], storage.exists
    monkeypatch.setattr(storage, "child_names", None)
    monkeypatch.setattr(
        storage,
        "exists",
        lambda *args: exists_calls.append(args) or original_exists(*args),
    )
    assert storage.VersionStore(spark, str(tmp_path)).latest() == latest_version
    assert len(exists_calls) < 15
    with pytest.raises(FileExistsError):
        store.commit(latest_version)


def test_single_file_feed_is_repartitioned_across_cores_preserving_rows(
    spark, medium_dir, monkeypatch
):
    monkeypatch.setattr(landed, "_WORTH_SPREADING_BYTES", 0)
    inputs = landed.Landed.from_parquet(spark, medium_dir)
    repartitioned_df = inputs.rows(SHIFTS)
    checksum_exprs = ("count(*)", "sum(hash(*))")
    assert (
        repartitioned_df.selectExpr("spark_partition_id()").distinct().count()
        == spark.sparkContext.defaultParallelism
    )
    assert rows(repartitioned_df, *checksum_exprs) == rows(
        inputs.table(SHIFTS.name), *checksum_exprs
    )


def test_failed_job_output_is_not_committed(spark, tmp_path):
    with pytest.raises(ZeroDivisionError), storage.output_folder(
        spark, str(tmp_path), "table"
    ) as output_dir:
        spark.range(1).write.parquet(f"{output_dir}/rows")
        raise ZeroDivisionError
    assert storage.VersionStore(spark, str(tmp_path / "table")).latest() is None


def test_keyed_table_matches_reference_dict_after_upserts_deletes_and_compaction(
    spark, tmp_path
):
    table, expected, rng = (
        KeyedTable(spark, str(tmp_path), ["id"], max_pending_changes=2),
        {},
        random.Random(1),
    )
    for _ in range(6):
        updates = {
            key: [rng.randrange(9) for _ in range(rng.randrange(3))]
            for key in rng.sample("abcdefgh", 4)
        }
        new_rows = [
            {"id": key, "value": value}
            for key, values in updates.items()
            for value in values
        ]
        keys_df = storage.create_small_df(
            spark, [{"id": key} for key in updates], SCHEMA
        )
        table.replace(keys_df, storage.create_small_df(spark, new_rows, SCHEMA))
        expected |= updates
        assert_same_rows(
            table.read().collect(),
            [(key, v) for key, values in expected.items() for v in values],
        )
    assert_same_rows(
        table.read(keys_df).collect(), [(row["id"], row["value"]) for row in new_rows]
    )
    assert (
        max(
            Counter(
                input_dir.name for input_dir in get_input_dirs(table.read())
            ).values()
        )
        <= 3
    )


def test_single_key_batch_reads_and_rewrites_only_its_bucket(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["id"], buckets=8, max_pending_changes=1)
    table.upsert(spark.range(1000).selectExpr("nullif(id, 999) AS id", "0 AS value"))
    initial_dirs = get_input_dirs(table.read())
    key_df = spark.range(7, 8)
    (bucket_dir,) = get_input_dirs(table.read(keys=key_df))
    for _ in range(3):
        table.upsert(table.read(keys=key_df).selectExpr("id", "value + 1 AS value"))
    assert {
        input_dir.name for input_dir in initial_dirs ^ get_input_dirs(table.read())
    } == {bucket_dir.name}
    assert rows(table.read().groupBy("value").count()) == [(0, 999), (3, 1)]
    assert rows(table.read(keys=spark.sql("SELECT explode(array(7, NULL)) AS id"))) == [
        (None, 0),
        (7, 3),
    ]
    assert table.read(keys=key_df.limit(0)).isEmpty()


def test_read_filters_by_partial_key_above_broadcast_limit(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(keyed_table, "MAX_BROADCAST_KEYS", 0)
    table = KeyedTable(spark, str(tmp_path), ["id", "part"])
    table.upsert(
        spark.range(100).selectExpr(
            "id", "explode(array(1, 2)) AS part", "'old' AS value"
        )
    )
    table.upsert(spark.range(50).selectExpr("id", "1 AS part", "'new' AS value"))
    actual = rows(table.read(keys=spark.range(49, 51)))
    assert actual == [(49, 1, "new"), (49, 2, "old"), (50, 1, "old"), (50, 2, "old")]


def test_batch_replay_is_idempotent_and_reads_are_snapshot_isolated(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["id"])
    table.upsert(spark.sql("SELECT 'a' AS id, 1 AS value"), batch_id=0)
    snapshot_df = table.read()
    for _ in range(2):
        stored_df = table.upsert(
            table.read().selectExpr("id", "value + 1 AS value"), batch_id=1
        )
        assert rows(stored_df, "id", "value") == rows(table.read()) == [("a", 2)]
    assert rows(snapshot_df) == [("a", 1)]


def test_keys_above_limit_are_not_broadcast_regardless_of_file_size(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(keyed_table, "MAX_BROADCAST_KEYS", 10)
    table = KeyedTable(spark, str(tmp_path), ["id"])
    table.upsert(spark.range(100).selectExpr("id", "'old' AS value"))
    table.upsert(spark.range(50).selectExpr("id", "'new' AS value"))
    result_df = table.read(keys=spark.range(40, 60).selectExpr("int(id) AS id"))
    assert rows(result_df) == [(n, "new" if n < 50 else "old") for n in range(40, 60)]
    plan = result_df._jdf.queryExecution().executedPlan().toString()
    assert not [
        line
        for line in plan.splitlines()
        if "BroadcastHashJoin" in line and "_packed_key" in line
    ]
