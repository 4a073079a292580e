"""Tests for stateful batch jobs: recovery after interruption, idempotent reruns and out-of-order input."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from cellfade.operators.means import health_report
from cellfade.operators.rates import PREV_TIME, rated
from cellfade.plans import compaction, queries
from cellfade.plans.landing import Landing
from cellfade.plans.replay import RunHistory
from cellfade.schema import M_VS, SOURCE_FILE, TEMPERATURE, TIME, UNIT
from cellfade.sources.tables import (
    TABLE_SCHEMAS,
    load_readings,
    load_table,
    split_into_periods,
)
from tests.helpers import (
    DAY,
    assert_same_rows,
    csv_file,
    csv_line,
    history,
    make_reading,
    sorted_rows,
    stopped_before,
    table,
)

RATE_COLUMNS = [UNIT, TIME, TEMPERATURE, M_VS, PREV_TIME, "velocity"]


def make_upload(spark, day: int, files: dict[str, str]):
    return table(
        spark,
        TABLE_SCHEMAS["upload_files"],
        ((1, datetime(2023, 5, day), *file) for file in files.items()),
    )


def landed_times(landing: Landing) -> list[tuple]:
    return sorted_rows(landing.rows().select(SOURCE_FILE, TIME))


def test_ingest_keeps_latest_version_after_interruption_and_out_of_order_uploads(
    spark, tmp_path
):
    newer_df = make_upload(
        spark,
        2,
        {"a/x.csv": csv_file(csv_line(1, 20)), "b/x.csv": csv_file(csv_line(1, 30))},
    )
    older_df = make_upload(
        spark,
        1,
        {"z/x.csv": csv_file(csv_line(1, 10)), "X.csv": csv_file(csv_line(1, 40))},
    )
    landing = Landing(spark, str(tmp_path))
    with stopped_before(landing.catalog.table):
        landing.ingest(newer_df)
    for upload_df in (newer_df, older_df):
        Landing(spark, str(tmp_path)).ingest(upload_df)
    assert landed_times(landing) == [("X.csv", "40"), ("x.csv", "30")]
    assert sorted_rows(landing.summary().select("path", "n_versions", "n_rows")) == [
        ("X.csv", 1, 1),
        ("b/x.csv", 3, 1),
    ]


def test_replay_overwrites_rows_of_existing_runs(awkward_tables, tmp_path):
    spark = awkward_tables.spark
    expected = awkward_tables.frame("replay_refresh_runs")
    readings_df, runs_df = (
        load_table(spark, awkward_tables.folder, name)
        for name in ("readings", "refresh_runs")
    )
    run_history = RunHistory(spark, str(tmp_path))
    run_history.replay(
        readings_df.withColumn(TEMPERATURE, F.col(TEMPERATURE) + 0.1), runs_df
    )
    run_history.replay(readings_df, runs_df, instants_per_pass=6)
    assert_same_rows(run_history.read(), expected)
    run_id = int(expected.run_id.max())
    assert_same_rows(run_history.read(run_id), expected[expected.run_id == run_id])


def test_compaction_overwrites_table_and_preserves_all_rows(awkward_tables, tmp_path):
    readings_df = awkward_tables.run(load_readings)
    compaction.compact_by_week(
        history(awkward_tables.spark, [make_reading(1, 7 * DAY)]), str(tmp_path)
    )
    assert_same_rows(
        compaction.compact_by_week(readings_df, str(tmp_path)).drop("week"), readings_df
    )
    partitions = {path.name for path in (tmp_path / compaction.TABLE_FOLDER).iterdir()}
    assert "week=-1" in partitions and "week=1" not in partitions


def test_weekly_summary_reflects_compacted_table(warehouse):
    weekly_summary = warehouse.run(queries.compact_readings).toArrow()
    assert_same_rows(
        weekly_summary.drop_columns("n_stored_files"),
        warehouse.defined("weekly_contents"),
    )
    assert set(weekly_summary["n_stored_files"].to_pylist()) == {1}


@pytest.mark.parametrize("n_periods", [1, 3, 50])
def test_split_into_periods_returns_each_row_once_in_order(spark, n_periods):
    timestamps = [
        (None,),
        *((datetime(2023, 1, day, hour),) for day in (1, 2, 9, 30) for hour in (0, 23)),
    ]
    period_dfs = split_into_periods(
        table(spark, "loaded_at timestamp_ntz", timestamps), "loaded_at", n_periods
    )
    assert [row for df in period_dfs for row in sorted_rows(df)] == timestamps
