"""End-to-end tests for the CLI commands, from input files to published results."""

import pytest

from cellfade import cli
from cellfade.plans.replay import RunHistory
from cellfade.quality.files import CHECKED_FOLDER
from cellfade.schema import TIME
from cellfade.sources.tables import table_location
from cellfade.streaming.intake import FolderStream
from tests.helpers import (
    DAY,
    assert_same_rows,
    csv_file,
    csv_line,
    history,
    make_reading,
    sorted_rows,
    write_files,
)

FADING_CAPACITY_CSV = csv_file(csv_line(1, 100, 30_000), csv_line(1, 110, 29_500))


@pytest.fixture
def run(spark):
    return lambda *args: cli.main([str(arg) for arg in args], spark)


def expected_report(velocity: float) -> list[tuple]:
    return [("m_vs", 1.5, velocity), ("temperature", 10.0, velocity)]


def test_refresh_requires_completed_ingest(run, tmp_path, capsys):
    with pytest.raises(SystemExit) as exc_info:
        run("refresh", tmp_path / "results", "--landing", tmp_path)
    assert exc_info.value.code == 1
    assert "Nothing has been landed" in capsys.readouterr().err
    assert not (tmp_path / "results").exists()


def test_watch_ingests_only_non_quarantined_lines(spark, run, tmp_path):
    folder = write_files(
        tmp_path / "data",
        {"a.csv": csv_file(csv_line(1, 100), csv_line(1, 110, energy=0.5))},
    )
    run("quarantine", folder, tmp_path / "lines")
    validated_df = spark.read.parquet(str(tmp_path / "lines" / CHECKED_FOLDER))
    assert sorted_rows(validated_df.select("table", "line_no", "reason")) == [
        ("clean", 2, None),
        ("quarantine", 3, "zero"),
    ]
    run("watch", folder, tmp_path / "job")
    assert sorted_rows(
        FolderStream(spark, str(tmp_path / "job"), folder).result().select(TIME)
    ) == [(100,)]


def test_compact_partitions_by_week(spark, run, tmp_path):
    history(spark, [make_reading(1, None), make_reading(1, 8 * DAY)]).write.parquet(
        str(tmp_path / "readings")
    )
    run("compact", tmp_path / "readings", tmp_path / "out")
    assert {path.name for path in (tmp_path / "out").glob("*/week=*")} == {
        "week=-1",
        "week=1",
    }


def test_replay_writes_run_history(awkward_tables, run, tmp_path):
    run(
        "replay",
        *(
            table_location(awkward_tables.folder, name)
            for name in ("readings", "refresh_runs")
        ),
        tmp_path,
    )
    run_history = RunHistory(awkward_tables.spark, str(tmp_path))
    assert_same_rows(run_history.read(), awkward_tables.defined("replay_refresh_runs"))


def test_query_writes_full_result(awkward_tables, run, tmp_path):
    run("query", "clean_readings", awkward_tables.folder, "--output", tmp_path / "out")
    assert_same_rows(
        awkward_tables.spark.read.parquet(str(tmp_path / "out")),
        awkward_tables.defined("clean_readings"),
    )
