"""Test that streaming jobs process rows exactly once despite out-of-order arrival and interrupted batches."""

import time

import pytest

from cellfade.operators.cleaning import clean
from cellfade.schema import DAY as EPOCH_DAY
from cellfade.schema import HISTORY_SCHEMA, REQUIRED_NAMES, SOURCE_FILE, TIME
from cellfade.sources.tables import load_readings
from cellfade.streaming import queries
from cellfade.streaming.backfill import backfill, watch_table
from cellfade.streaming.intake import DistinctReadingStream, FolderStream
from cellfade.streaming.monitoring import CapacityAlertStream
from tests.helpers import (
    DAY,
    configured,
    csv_file,
    csv_line,
    history,
    logged_events,
    make_reading,
    sorted_rows,
    stopped_before,
    task_metrics,
    write_files,
)


def remove_last_checkpoint_commit(job_dir) -> None:
    """Delete the latest checkpoint commit to simulate a crash after a batch's tables were written."""
    last_commit = max(
        (job_dir / "progress" / "commits").glob("[0-9]*"),
        key=lambda path: int(path.name),
    )
    last_commit.unlink()
    last_commit.with_name(f".{last_commit.name}.crc").unlink(missing_ok=True)


def test_deduplication_emits_each_reading_once_with_a_valid_source_file(warehouse):
    output_rows = sorted_rows(warehouse.run(queries.stream_deduplicate))
    source_rows = set(
        sorted_rows(
            clean(warehouse.run(load_readings)).select(*REQUIRED_NAMES, SOURCE_FILE)
        )
    )
    assert set(output_rows) <= source_rows
    assert sorted(row[:-1] for row in output_rows) == sorted(
        {row[:-1] for row in source_rows}
    )


def test_duplicates_are_dropped_after_compaction_and_replay(spark, tmp_path):
    job = DistinctReadingStream(spark, str(tmp_path / "job"))
    input_dir = str(tmp_path / "inbox")
    for name, times in (
        ("a.csv", [1, 1]),
        ("b.csv", [1, 900 * DAY]),
        ("c.csv", [1, 2, 900 * DAY]),
    ):
        history(
            spark, (make_reading(1, ts, source_file=name) for ts in times)
        ).write.mode("append").parquet(input_dir)
        job.start(
            watch_table(spark, input_dir, HISTORY_SCHEMA), compact_every=2
        ).awaitTermination()
        remove_last_checkpoint_commit(tmp_path / "job")
    assert sorted_rows(job.result().select(TIME, SOURCE_FILE)) == [
        (1, "a.csv"),
        (2, "c.csv"),
        (900 * DAY, "b.csv"),
    ]


def test_late_readings_retract_an_alert(spark, tmp_path):
    job = CapacityAlertStream(spark, str(tmp_path / "job"))
    input_dir = str(tmp_path / "inbox")
    initial_df = history(
        spark,
        [
            make_reading(1, DAY),
            make_reading(1, 2 * DAY, 20_000),
            make_reading(1, 3 * DAY, 20_000),
        ],
    )
    assert sorted_rows(backfill(job, [initial_df], input_dir)) == [(1, 2, 400.0, 600.0)]
    late_df = history(
        spark, [make_reading(1, 2 * DAY + 1), make_reading(1, 2 * DAY + 2)]
    )
    assert sorted_rows(backfill(job, [late_df], input_dir)) == [(1, 3, 400.0, 600.0)]
    assert sorted_rows(job.alerts.changes(1).select(EPOCH_DAY, "removed")) == [
        (2, True),
        (3, False),
    ]


def test_folder_stream_ingests_each_file_once_and_records_rejects(spark, tmp_path):
    input_dir = write_files(
        tmp_path / "data",
        {"a.csv": csv_file(csv_line(1, 10), csv_line(0, 11)), "bad.csv": "a;b\n"},
    )
    job = FolderStream(spark, str(tmp_path / "job"), input_dir)
    with stopped_before(job.rejects):
        job.catch_up(job.arrivals())

    new_files = {
        "b 1%.csv": "fleet," + csv_file("North," + csv_line(1, 20)),
        "old/c.csv": csv_file(csv_line(1, 30)),
    }
    write_files(
        tmp_path / "data",
        {**new_files, "_hidden.csv": csv_file(csv_line(1, 40)), "empty.csv": ""},
    )
    job = FolderStream(spark, str(tmp_path / "job"), input_dir)
    for _ in range(2):
        job.catch_up(job.arrivals())
    assert sorted_rows(job.result().select(SOURCE_FILE, TIME)) == [
        ("_hidden.csv", 40),
        ("a.csv", 10),
        ("b 1%.csv", 20),
    ]
    assert sorted_rows(job.rejects.read().select("path")) == [
        ("bad.csv",),
        ("empty.csv",),
    ]


def test_restarted_stream_has_low_task_and_result_size_overhead_per_file(
    spark, tmp_path
):
    def measure_result_sizes(n_files: int) -> list[int]:
        root = tmp_path / str(n_files)
        times = range(1, n_files + 1)
        input_dir = write_files(
            root / "data", {f"{ts}.csv": csv_file(csv_line(1, ts)) for ts in times}
        )
        job = FolderStream(spark, str(root / "job"), input_dir)
        with logged_events(spark, root / "log") as events:
            for _ in range(2):
                job.catch_up(job.arrivals())
        assert sorted_rows(job.result().select(TIME, SOURCE_FILE)) == [
            (ts, f"{ts}.csv") for ts in times
        ]
        return [task["Result Size"] for task in task_metrics(events)]

    baseline_sizes = measure_result_sizes(40)
    scaled_sizes = measure_result_sizes(240)
    assert len(scaled_sizes) - len(baseline_sizes) < 10
    assert (sum(scaled_sizes) - sum(baseline_sizes)) / 200 < 2_500


def test_folder_stream_uses_caller_session_without_changing_its_config(spark, tmp_path):
    job = FolderStream(spark, str(tmp_path / "job"), write_files(tmp_path / "data", {}))
    original_conf = spark.conf.getAll
    query = job.start(job.arrivals(), every="1 hour")
    try:
        assert query.id in [active_query.id for active_query in spark.streams.active]
        assert spark.conf.getAll == original_conf
        assert not spark.catalog.listTables("global_temp")
    finally:
        query.stop()


def test_folder_stream_supports_session_with_spark_core_config(spark, tmp_path):
    session = spark.newSession()
    with configured(
        session, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}
    ):
        session.conf.set("spark.executor.memory", "2g")
    input_dir = write_files(tmp_path / "data", {"a.csv": csv_file(csv_line(1, 10))})
    job = FolderStream(session, str(tmp_path / "job"), input_dir)
    job.catch_up(job.arrivals())
    assert sorted_rows(job.result().select(SOURCE_FILE, TIME)) == [("a.csv", 10)]


def test_running_stream_ingests_hidden_and_empty_files_once(spark, tmp_path):
    job = FolderStream(spark, str(tmp_path / "job"), write_files(tmp_path / "data", {}))
    query = job.start(job.arrivals(), every="200 milliseconds")

    def wait_for_batches(n_batches: int) -> None:
        last_batch_id = query.lastProgress["batchId"] if query.lastProgress else -1
        deadline = time.monotonic() + 120
        while (
            not query.lastProgress
            or query.lastProgress["batchId"] < last_batch_id + n_batches
        ):
            assert not query.awaitTermination(0.1) and time.monotonic() < deadline

    try:
        wait_for_batches(1)
        write_files(
            tmp_path / "drafts", {"_b.csv": csv_file(csv_line(1, 10)), "empty.csv": ""}
        )
        for staged_file in (tmp_path / "drafts").iterdir():
            (tmp_path / "data" / staged_file.name).hardlink_to(staged_file)
        wait_for_batches(4)
    finally:
        query.stop()
    assert sorted_rows(job.result().select(SOURCE_FILE, TIME)) == [("_b.csv", 10)]
    assert sorted_rows(job.rejects.read().select("path", "status")) == [
        ("empty.csv", "bad_header")
    ]
    assert len(job.rows.batches()) <= 2
