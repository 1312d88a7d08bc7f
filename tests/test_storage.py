import json
from types import SimpleNamespace
from unittest.mock import Mock

import pytest

from tallyhouse import files
from tallyhouse.schemas import INT, TEXT, columns
from tallyhouse.sources.batch_tables import BatchTable, UpsertTable, before
from tallyhouse.workspace import materialize, get_shared_dir
from tests.building import make_df
from tests.comparing import assert_rows

SCHEMA = columns(name=TEXT, version=INT)


@pytest.fixture
def rows(spark):
    return lambda *values: make_df(spark, "name string, version int", values)


def test_materialize_writes_to_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert all(
        checkpoint_dir in path for path in materialize(spark.range(5)).inputFiles()
    )


def test_cluster_without_checkpoint_dir_raises():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(sparkContext=spark_context, conf={}))


def test_directory_listing_handles_special_characters(spark, tmp_path):
    special_dir = tmp_path / "a, {b} c%20"
    assert files.child_names(spark, str(special_dir)) == []
    special_dir.mkdir()
    assert files.child_names(spark, str(special_dir)) == []
    for name in ("x,y", "é }", "_z"):
        (special_dir / name).touch()
    assert files.child_names(spark, str(special_dir)) == ["_z", "x,y", "é }"]


def test_marker_file_is_never_overwritten(spark, folder):
    files.create_json(spark, f"{folder}/marker.json", {"text": "é"})
    with pytest.raises(FileExistsError):
        files.create_json(spark, f"{folder}/marker.json", {})
    assert files.read_json(spark, f"{folder}/marker.json") == {"text": "é"}


def test_batch_replay_is_idempotent_and_empty_batches_are_skipped(spark, folder, rows):
    table = BatchTable(spark, folder, SCHEMA)
    assert table.read().count() == 0
    for batch_id, batch in [(0, [("a", 1)]), (1, []), (2, [("b", 1)]), (2, [("b", 1)])]:
        table.write(rows(*batch), batch_id)
    assert_rows(table.read(), [(0, "a", 1), (2, "b", 1)])
    assert table.loose_batches() == [0, 2]


def test_uncommitted_write_is_not_visible_to_readers(spark, tmp_path, rows):
    BatchTable(spark, str(tmp_path), SCHEMA).write(rows(("first try", 1)), 0)
    BatchTable(spark, str(tmp_path), SCHEMA).write(rows(("cut short", 1)), 0)
    max(tmp_path.glob("_published/[0-9]*.json")).unlink()
    table = BatchTable(spark, str(tmp_path), SCHEMA)
    snapshot_df = table.read()
    table.write(rows(("replayed", 1)), 0)
    assert_rows(snapshot_df, [(0, "first try", 1)])
    assert_rows(table.read(), [(0, "replayed", 1)])


def test_write_after_checkpoint_loss_raises(spark, folder, rows):
    BatchTable(spark, folder, SCHEMA).write(rows(("a", 1)), 5)
    with pytest.raises(ValueError, match="checkpoint"):
        BatchTable(spark, folder, SCHEMA).write(rows(("b", 1)), 0)


def test_compaction_retains_old_files_until_commit(spark, folder, rows):
    table = BatchTable(spark, folder, SCHEMA)
    table.write(rows(("a", 1)), 0)
    table.write(rows(("b", 1)), 1)
    with pytest.raises(Exception, match="lost"):
        table.compact(lambda df: df.filter("assert_true(name = 'a', 'lost') IS NULL"))
    assert table.loose_batches() == [0, 1]
    table.compact(lambda df: df.coalesce(1))
    table.write(rows(("b", 1)), 1)
    table.write(rows(("c", 1)), 2)
    assert_rows(table.read(), [(0, "a", 1), (1, "b", 1), (2, "c", 1)])
    assert len(table.read().inputFiles()) == len(table.folders_in_use()) == 3
    table.rewrite(rows(("d", 1)).selectExpr("4L AS batch_id", "*"), range(1, 5))
    assert_rows(table.read(), [(0, "a", 1), (4, "d", 1)])


def test_compaction_preserves_concurrent_writes(spark, folder, rows):
    writer = BatchTable(spark, folder, SCHEMA)
    compactor = BatchTable(spark, folder, SCHEMA)
    writer.write(rows(("a", 1)), 0)

    def write_during_compaction(df):
        writer.write(rows(("b", 1)), 1)
        return df

    compactor.compact(write_during_compaction)
    writer.write(rows(("c", 1)), 2)
    assert_rows(compactor.read(), [(0, "a", 1), (1, "b", 1), (2, "c", 1)])
    assert compactor.loose_batches() == [1, 2]


def test_long_running_stream_restarts_and_reads_latest_rows_without_listing_files(
    spark, tmp_path, rows, monkeypatch
):
    BatchTable(spark, str(tmp_path), SCHEMA).write(rows(("a", 1)), 0)
    marker = json.loads(min(tmp_path.glob("_published/[0-9]*.json")).read_text())
    for batch_count in range(2, 3001):
        marker["facts"]["parts"][0]["stop"] = batch_count
        (tmp_path / "_published" / f"{batch_count:012d}.json").write_text(
            json.dumps(marker)
        )
        (tmp_path / marker["folder"] / f"batch={batch_count - 1}").mkdir()
    monkeypatch.setattr(files, "child_names", None)
    monkeypatch.setattr(files, "exists", Mock(wraps=files.exists))
    reopened_table = BatchTable(spark, str(tmp_path), SCHEMA)
    reopened_table.write(rows(("b", 1)), 3000)
    assert_rows(reopened_table.newest(10), [(3000, "b", 1)])
    # Allow 2 * 12 lookups to find the last of 3,000 markers and 2 * 10 for the latest batches.
    assert files.exists.call_count < 2 * 12 + 2 * 10 + 10


def test_upsert_table_keeps_highest_version_across_compactions(spark, folder, rows):
    table = UpsertTable(spark, folder, SCHEMA, ["name"], ["version"], compact_after=2)
    batches = [
        [("a", 5), ("b", 1)],
        [("a", 3)],
        [("b", 2)],
        [("c", 1)],
        [("a", 4), ("c", 2)],
    ]
    for batch_id, batch in [*enumerate(batches), (4, batches[4])]:
        table.upsert(rows(*batch), batch_id)
    assert_rows(table.read(), [("a", 5), ("b", 2), ("c", 2)])
    assert_rows(table.read(before(4)), [("a", 5), ("b", 2), ("c", 1)])
    assert table.offered().count() == 5
