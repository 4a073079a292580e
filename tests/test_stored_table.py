"""Test `StoredTable` and the workspace directory for intermediate tables."""

from pathlib import Path
from types import SimpleNamespace

import pytest

from cellfade import workspace
from cellfade.sources.stored_table import StoredTable
from tests.helpers import configured, sorted_rows, table

TABLE_SCHEMA = "name string, value long"


@pytest.fixture
def stored(spark, tmp_path):
    stored_table = StoredTable(
        spark, str(tmp_path / "table [1]"), TABLE_SCHEMA, key=("name",)
    )
    stored_table.append(table(spark, TABLE_SCHEMA, [("a", 1), ("b", 2), ("c", 3)]))
    return stored_table


def test_updates_replace_by_key_and_earlier_versions_stay_readable(spark, stored):
    stored.replace(
        table(spark, "name string", [("a",), ("b",)]),
        table(spark, TABLE_SCHEMA, [("a", 4), ("a", 4)]),
    )
    stored.upsert(table(spark, TABLE_SCHEMA, [("c", 5), ("d", None)]))
    assert sorted_rows(stored.read()) == [("a", 4), ("a", 4), ("c", 5), ("d", None)]
    assert sorted_rows(stored.read(through=1)) == [("a", 4), ("a", 4), ("c", 3)]
    assert sorted_rows(stored.replaced(1)) == [("a", 1), ("b", 2)]


def test_merge_writes_only_changed_rows(spark, stored):
    expected = [("a", 1), ("b", 7), ("d", 8)]
    batch_id = stored.merge(stored.read(), table(spark, TABLE_SCHEMA, expected))
    assert sorted_rows(stored.read()) == expected
    assert sorted_rows(stored.changes(batch_id)) == [
        ("b", 2, True),
        ("b", 7, False),
        ("c", 3, True),
        ("d", 8, False),
    ]


def test_batch_append_is_idempotent_and_visible_only_after_commit(spark, stored):
    batch_df = table(spark, TABLE_SCHEMA, [("d", 4)])
    stored.append(batch_df, batch=1)
    next(Path(stored.location).glob("batch-00000001-*/_SUCCESS")).unlink()

    reopened_table = StoredTable(spark, stored.location, TABLE_SCHEMA, key=("name",))
    assert reopened_table.read().count() == 3
    reopened_table.append(batch_df, batch=1)
    reopened_table.append(batch_df, batch=1)
    assert reopened_table.read().count() == 4


def test_read_skips_compacted_batches(spark, stored):
    stored.upsert(table(spark, TABLE_SCHEMA, [("a", 4)]))
    stored.compact()
    assert all("/snapshot-" in path for path in stored.read().inputFiles())
    stored.upsert(table(spark, TABLE_SCHEMA, [("b", 5)]))
    assert sorted_rows(stored.read()) == [("a", 4), ("b", 5), ("c", 3)]


def test_incremental_compaction_merges_recent_batches_and_defers_full_rewrite(
    spark, stored
):
    layouts = []
    for value in range(4, 10):
        stored.upsert(table(spark, TABLE_SCHEMA, [("a", value)]))
        stored.tidy(2)
        assert sorted_rows(stored.read()) == [("a", value), ("b", 2), ("c", 3)]
        dir_names = {Path(path).parents[1].name for path in stored.read().inputFiles()}
        layouts.append(" ".join(sorted(name.partition("-")[0] for name in dir_names)))
    assert layouts == [
        "bundle",
        "batch bundle",
        "bundle bundle",
        "batch bundle bundle",
        "snapshot",
        "batch snapshot",
    ]
    assert sorted_rows(stored.read(through=2))[0] == ("a", 5)


def test_intermediate_tables_use_shared_directory_and_cleanup_preserves_other_files(
    spark, tmp_path
):
    (tmp_path / "someone else's.parquet").touch()
    allow_core_settings = {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}
    with configured(spark, allow_core_settings), configured(
        spark, {workspace.SHARED_FOLDER_SETTING: str(tmp_path)}
    ):
        with workspace.short_lived_work(spark):
            paths = workspace.materialize(spark.range(3)).inputFiles()
    assert paths and all(str(tmp_path) in path for path in paths)
    assert [path.name for path in tmp_path.rglob("*.parquet")] == [
        "someone else's.parquet"
    ]


def test_cluster_session_requires_shared_directory():
    session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match=workspace.SHARED_FOLDER_SETTING):
        workspace.shared_folder(session)
