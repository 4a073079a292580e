"""Test that query plans prune columns and stay distributed, and that skew handling gives exact results."""

import random
import re
import statistics

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellfade.catalog import get_all_queries
from cellfade.operators.components import connected_components
from cellfade.operators.ranking import exact_medians, with_rank
from cellfade.operators.rates import build_rate_table
from cellfade.operators.scopes import day_range_predicate
from cellfade.operators.skew import join_group_stats, exceeds_row_count, skew_aware_join
from cellfade.quality.overlaps import file_groups
from cellfade.quality.timeline import find_stuck_gauges
from cellfade.schema import (
    CHARGE,
    DAY,
    ENERGY,
    M_VS,
    REQUIRED_NAMES,
    TEMPERATURE,
    TIME,
    UNIT,
)
from cellfade.settings import MAX_GROUP_ROWS
from cellfade.sources.tables import load_readings
from cellfade.workspace import materialize
from tests.helpers import (
    assert_same_rows,
    configured,
    history,
    logged_events,
    make_reading,
    sorted_rows,
    table,
    task_metrics,
)

QUERIES = get_all_queries()


@pytest.fixture
def long_but_not_crowded(spark):
    """Set a group row limit that the largest unit in `awkward_tables` exceeds in total, but not on any one day."""
    with configured(spark, {MAX_GROUP_ROWS.key: "400"}):
        yield


@pytest.fixture
def plan_of(capsys):
    def get_final_plan(df: DataFrame) -> str:
        df.collect()
        df.explain()
        return capsys.readouterr().out.partition("== Initial Plan ==")[0]

    return get_final_plan


def test_combined_report_uses_one_column_pruned_scan_and_one_window(
    sample_tables, plan_of
):
    with configured(sample_tables.spark, {"spark.sql.maxMetadataStringLength": "2000"}):
        plan = plan_of(sample_tables.run(QUERIES["report_keeping_zero_keys"]))
    (read_schema,) = re.findall(r"ReadSchema: struct<(.*)>", plan)
    assert set(re.findall(r"(\w+):", read_schema)) == set(REQUIRED_NAMES)
    assert f"Not(EqualTo({UNIT},0))" in plan
    assert plan.count("Window [") == 1
    assert not re.search("Python|Arrow|Pandas|Join|SinglePartition", plan)


@pytest.mark.parametrize(
    "name", ["degradation_rate", "frozen_gauge_runs", "charge_sessions", "trip_energy"]
)
def test_readings_are_shuffled_once_in_short_and_long_series(
    awkward_tables, long_but_not_crowded, plan_of, name
):
    """Expect one shuffle each for short series, long series and the long series' day-boundary rows."""
    plan = plan_of(awkward_tables.run(QUERIES[name]))
    assert len(re.findall(r"- Exchange hashpartitioning", plan)) == 3


TIMESTAMP_EXPRESSIONS = {
    "long": "1 + id * 600",
    "stuck": "1 + id % 3",
    "copies": "1",
    "milliseconds": "1 + id * 600000",
}


@pytest.fixture
def most_rows_in_a_task(spark, tmp_path):
    """Provide a runner that returns a job's result and peak shuffle rows per task, under a 500-row group limit."""
    settings = {
        MAX_GROUP_ROWS.key: "500",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "16",
    }

    def run(job) -> tuple:
        with configured(spark, settings), logged_events(
            spark, tmp_path / "log"
        ) as events:
            result = job()
        rows_read = (
            task["Shuffle Read Metrics"]["Total Records Read"]
            for task in task_metrics(events)
        )
        rows_written = (
            task["Shuffle Write Metrics"]["Shuffle Records Written"]
            for task in task_metrics(events)
        )
        return result, max(*rows_read, *rows_written)

    return run


def make_skewed_readings(spark, clock: str, energy_expr: str) -> DataFrame:
    """Generate 60,000 readings, a third of which belong to unit 1."""
    return spark.range(0, 60_000, numPartitions=16).selectExpr(
        f"if(id < 20000, 1, 2 + id % 500) AS {UNIT}",
        f"bigint({TIMESTAMP_EXPRESSIONS[clock]}) AS {TIME}",
        f"bigint({energy_expr}) AS {ENERGY}",
        *(f"50D AS {name}" for name in (CHARGE, TEMPERATURE, M_VS)),
        "'0' AS vehicle_speed_kph",
    )


@pytest.mark.parametrize(
    "clock, n_rates",
    [("long", 19_999), ("stuck", 2), ("copies", 0), ("milliseconds", 19_999)],
)
def test_skewed_unit_is_split_across_tasks(spark, most_rows_in_a_task, clock, n_rates):
    readings = make_skewed_readings(
        spark, clock, "30000" if clock == "copies" else "30000 + id"
    )
    counts = F.count("*"), F.count_if(F.col("velocity") != 0)
    result, max_rows = most_rows_in_a_task(
        lambda: build_rate_table(readings).where(f"{UNIT} = 1").agg(*counts).first()
    )
    assert result == (20_000, n_rates) and max_rows < 20_000 / 3


def test_run_merging_stays_distributed_with_one_reading_per_day(
    spark, most_rows_in_a_task
):
    readings = make_skewed_readings(spark, "milliseconds", "30000 + id div 1250")
    result, max_rows = most_rows_in_a_task(
        lambda: find_stuck_gauges(readings).select(UNIT, "n_readings").collect()
    )
    assert result == [(1, 1_250)] * 16 and max_rows < 20_000 / 3


def test_ranks_and_medians_of_large_and_small_groups(spark, tight_limits):
    rng = random.Random(0)
    groups = {
        size: [float(value) for value in rng.sample(range(-999, 999), size)]
        for size in (1, 2, 40, 41, 500)
    }
    df = table(
        spark,
        "size long, value double",
        ((size, value) for size in groups for value in groups[size]),
    )
    assert_same_rows(
        with_rank(df, ["size"], ["value"]),
        [
            (size, value, rank, size)
            for size in groups
            for rank, value in enumerate(sorted(groups[size]))
        ],
    )
    assert_same_rows(
        exact_medians(df.union(df), ["size"], {"median": "value"}),
        [(size, statistics.median(values)) for size, values in groups.items()],
    )


def test_group_stats_above_broadcast_limit_join_to_hot_and_rare_keys(
    spark, tight_limits
):
    df = table(spark, "key long", zip([*[0] * 50, *range(1, 30), None]))
    stats_df = df.where("key < 20").groupBy("key").count()
    assert exceeds_row_count(stats_df, 19) and not exceeds_row_count(stats_df, 20)
    assert_same_rows(
        join_group_stats(df, stats_df, ["key"], "count"),
        df.join(stats_df, "key", "left"),
    )


@pytest.mark.parametrize("how", ["inner", "left_semi", "left_anti"])
def test_skew_aware_join_matches_plain_join_and_keeps_hot_key_distributed(
    spark, tight_limits, how
):
    df = spark.range(0, 600, numPartitions=4).selectExpr(
        "if(id % 2 = 0, 7, nullif(id % 90, 1)) AS key", "id"
    )
    lookup_df = spark.range(40).selectExpr("id AS key", "-id AS fact")
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        joined_df = skew_aware_join(df, lookup_df, ["key"], how)
        assert_same_rows(joined_df, df.join(lookup_df, "key", how))
        assert (
            joined_df.groupBy("key", F.spark_partition_id())
            .count()
            .where("count > 100")
            .isEmpty()
        )


def test_outlier_timestamps_do_not_prevent_pruning_unaffected_days(spark):
    affected_days = {-3, 0, 19_400, 19_699, 19_700, *range(19_699_000, 19_701_000, 7)}
    df = table(spark, f"{DAY} long", zip(affected_days | set(range(19_358, 19_723))))
    scanned_days = {
        day
        for (day,) in df.where(
            day_range_predicate(table(spark, f"{DAY} long", zip(affected_days)))
        ).collect()
    }
    assert scanned_days == affected_days


def test_connected_components_resolves_long_chains_across_partitions(
    spark, tight_limits
):
    nodes = random.Random(0).sample(range(600), 600)
    chains = nodes[:400], nodes[400:]
    edges = random.Random(1).sample(
        [edge for chain in chains for edge in zip(chain, chain[1:])], 598
    )
    result = connected_components(
        table(spark, "one long, other long", edges).repartition(7)
    )
    assert sorted_rows(result) == sorted(
        (node, min(chain)) for chain in chains for node in chain if node != min(chain)
    )


def test_duplicate_files_are_grouped_without_enumerating_pairs(spark):
    copies = [
        make_reading(1, time, source_file=f"copy {file_id:04}.csv")
        for file_id in range(3_000)
        for time in (1, 2)
    ]
    overlaps = [
        make_reading(2, 1, source_file=name) for name in ("copy 0007.csv", "other.csv")
    ]
    summary = (
        file_groups(history(spark, copies + overlaps))
        .groupBy("group_file", "group_size", "n_linked")
        .count()
    )
    assert sorted_rows(summary) == [
        ("copy 0000.csv", 3_001, *counts)
        for counts in ((1, 1), (2_999, 2_999), (3_000, 1))
    ]


def test_overlap_counting_stays_distributed_when_distinct_files_share_one_reading(
    spark, most_rows_in_a_task
):
    """Each of 2,500 files has a unique set of overlap groups and needs all 40 words of the shared group's bitmap."""
    file_times = (
        (file_id, time)
        for file_id in range(2_500)
        for time in (1, 100 + file_id % 50, 200 + file_id // 50)
    )
    readings = materialize(
        history(
            spark,
            (
                make_reading(1, time, source_file=f"{n:04}.csv")
                for n, time in file_times
            ),
        )
    )
    result, max_rows = most_rows_in_a_task(
        lambda: file_groups(readings, 10).groupBy("n_linked").count().collect()
    )
    assert result == [(2_499, 2_500)] and max_rows < 2_500 * 40 / 3


def test_file_groups_match_reference_with_low_group_size_threshold(
    awkward_tables, long_but_not_crowded
):
    groups = file_groups(awkward_tables.run(load_readings), crowd_size=2)
    assert_same_rows(groups, awkward_tables.defined("overlapping_file_groups"))
