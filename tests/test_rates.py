"""Test the standard rate analysis on small datasets with hand-calculated results."""

import random

import pytest
from pyspark.errors import AnalysisException

from cellfade.operators import cleaning, columns, queries
from cellfade.operators.means import health_report
from cellfade.operators.rates import build_rate_table, rated
from cellfade.schema import READING_SCHEMA, REQUIRED_NAMES, TIME, UNIT
from cellfade.settings import MAX_GROUP_ROWS
from cellfade.sources.tables import empty_table
from tests.helpers import (
    DAY,
    assert_same_rows,
    configured,
    history,
    make_reading,
    sorted_rows,
    table,
)

EXAMPLE_READINGS = [
    make_reading(1, 100, 30_000, 50.0, 10.0, 1.5),  # No rate: first reading
    make_reading(1, 110, 29_500, 50.0, 10.0, 1.5),  # Rate 1.0
    make_reading(1, 120, 10_000, 50.0, 0.0, 1.5),  # Dropped: zero temperature
    make_reading(1, 130, 22_000, 40.0, 20.0, 0.5),  # Rate 2.0, measured from time 110
    make_reading(1, 140, 11_000, 20.0, 20.0, 1.5),  # No rate: capacity unchanged
    make_reading(1, 150, 11_100, 20.0, -5.0, 1.5),  # Rate -0.5, measured from time 140
    make_reading(2, 100, 40_000, 80.0, 20.0, 0.5),
    make_reading(2, 105, 39_000, None, 20.0, 0.5),  # Dropped: null charge
    make_reading(
        2, 120, 21_000, 50.0, 10.0, 0.5
    ),  # Rate 4.0, grouped by this reading's temperature
    make_reading(3, 100, 30_000, 50.0, 30.0, 2.5),
    make_reading(0, 100, 30_000, 50.0, 10.0, 1.5),  # Dropped: unit ID 0
    make_reading(0, 110, 20_000, 50.0, 10.0, 1.5),
]
EXPECTED_REPORT = [
    ("m_vs", 0.5, 2, 3.0),
    ("m_vs", 1.5, 2, 0.25),
    ("temperature", -5.0, 1, -0.5),
    ("temperature", 10.0, 2, 2.5),
    ("temperature", 20.0, 1, 2.0),
]


@pytest.fixture(
    params=[MAX_GROUP_ROWS.default, 2], ids=["whole series", "split series"]
)
def any_limit(spark, request):
    with configured(spark, {MAX_GROUP_ROWS.key: str(request.param)}):
        yield


def test_report_matches_worked_example(spark, any_limit):
    assert_same_rows(
        health_report(rated(history(spark, EXAMPLE_READINGS))), EXPECTED_REPORT
    )


def test_report_is_invariant_to_order_duplicates_and_partitioning(spark, any_limit):
    shuffled = random.Random(0).sample(EXAMPLE_READINGS * 3, len(EXAMPLE_READINGS) * 3)
    readings = history(spark, shuffled).select(*reversed(REQUIRED_NAMES)).repartition(5)
    assert_same_rows(health_report(rated(readings)), EXPECTED_REPORT)


def test_timestamp_ties_assign_rate_to_lowest_reading_and_lag_from_highest(
    spark, any_limit
):
    readings = [
        make_reading(7, 100, 30_000),
        make_reading(7, 110, 29_500),
        make_reading(7, 110, 29_000),
        make_reading(7, 120, 28_000),
    ]
    assert_same_rows(
        build_rate_table(history(spark, readings)).select(
            TIME, "capacity", "prev_capacity", "velocity"
        ),
        [
            (100, 600.0, None, 0.0),
            (110, 580.0, 600.0, 2.0),
            (110, 590.0, 580.0, None),
            (120, 560.0, 590.0, 3.0),
        ],
    )


def test_rates_span_arbitrarily_long_gaps(spark, any_limit):
    times = [-(2**63), -1, 1, DAY - 1, DAY, 400 * DAY, 2**63 - 1]
    readings = history(
        spark,
        (make_reading(1, time, 30_000 - 50 * step) for step, time in enumerate(times)),
    )
    expected = [(end, 1 / (end - start)) for start, end in zip(times, times[1:])]
    assert_same_rows(rated(readings).select(TIME, "velocity"), expected, abs_tol=0)


def test_valid_zeros_can_be_retained_and_affect_the_next_rate(spark):
    rates = rated(
        history(spark, EXAMPLE_READINGS), nonzero=cleaning.NONZERO_COLUMNS
    ).filter(f"{UNIT} = 1")
    assert_same_rows(
        rates.select(TIME, "velocity"),
        [(110, 1.0), (120, 39.0), (130, -35.0), (150, -0.5)],
    )


@pytest.mark.parametrize(
    "query", [queries.mean_rate_by_temperature, queries.mean_rate_by_m_vs]
)
def test_results_are_sorted_and_numbered(warehouse, query):
    rows = warehouse.run(query).collect()
    assert rows == sorted(rows)
    assert [row.position for row in rows] == list(range(1, len(rows) + 1))


def test_combined_report_is_sorted_by_dimension_and_key(awkward_tables):
    rows = awkward_tables.run(queries.sort_by_key).collect()
    assert rows == sorted(rows)


def test_union_aligns_columns_by_name(spark):
    left = table(spark, "m_vs long, unitid long", [(1, 2)])
    right = table(spark, "unitid long, m_vs long", [(2, 1)])
    assert sorted_rows(columns.union_by_name(left, right)) == [(1, 2), (1, 2)]


def test_optional_columns_are_dropped_by_raw_or_normalised_name(spark):
    df = table(
        spark,
        "`Unnamed: 0.1` string, unnamed_0 string, mil_V string, unitID long, note string",
        [],
    )
    assert columns.drop_optional_columns(df).columns == ["unitID", "note"]


def test_conform_to_schema_matches_by_name_and_rejects_incompatible_input(spark):
    readings = empty_table(spark)
    downcast_df = readings.select(*reversed(REQUIRED_NAMES)).withColumn(
        UNIT, readings[UNIT].cast("int")
    )
    assert columns.conform_to_schema(downcast_df).schema == READING_SCHEMA
    with pytest.raises(ValueError, match="m_vs"):
        columns.conform_to_schema(readings.drop("m_vs"))
    with pytest.raises(AnalysisException):
        columns.conform_to_schema(
            readings.withColumn(UNIT, readings[UNIT].cast("string"))
        )
