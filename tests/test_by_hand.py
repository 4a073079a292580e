"""Boundary cases for each report, using small synthetic tables and manually calculated expected results.

Charge defaults to 50, so 50 Wh corresponds to a capacity of 1 and 30,000 Wh to a capacity of 600.
"""

import math
from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime
from typing import NamedTuple

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from cellfade.catalog import get_all_queries
from cellfade.schema import CHARGE, ENERGY, M_VS, TEMPERATURE
from tests.awkward import NAN, SCHEMAS
from tests.helpers import DAY, HEADER, assert_same_rows, csv_file, make_reading

WEEK = 7 * DAY
JAN, FEB, MAR = (datetime(2023, month, 1) for month in (1, 2, 3))


class Case(NamedTuple):
    tables: dict[str, list[dict]]
    expected: list[tuple]
    shown: str = "true"


def make_archive_row(
    path: str, content: str | None, modified_at: datetime = JAN
) -> dict:
    return {"path": path, "content": content, "modified_at": modified_at}


def readings_with_rate(unit: int, rate: int, time: int = 2, **values) -> list[dict]:
    """Return two readings for a unit, one second apart, where the later one has the given ``rate`` and ``values``."""
    return [
        make_reading(unit, time - 1),
        make_reading(unit, time, 30_000 - 50 * rate, **values),
    ]


def reading_on_day(unit: int, day: int, capacity: int, **values) -> dict:
    return make_reading(unit, day * DAY + 1, 50 * capacity, **values)


def scan_csv_inferred() -> Case:
    content = (
        f"{HEADER},,empty\n"
        + f'50,NaN,{2**63 - 1},{2**63},"1,5", 7,+1\n\n'
        + '-0,1e3,"-1",1,2,8,,,surplus'
    )
    columns = [
        (CHARGE, 2, "bigint", False),
        (TEMPERATURE, 2, "double", True),
        ("unitID", 2, "bigint", True),
        ("RptTimestamp", 2, "double", False),
        (M_VS, 2, "string", False),
        (ENERGY, 2, "double", False),
        ("_c6", 1, "bigint", None),
        ("empty", 0, "string", None),
    ]
    files = [
        make_archive_row("a.csv", content),
        make_archive_row("old/a.csv", content),
        make_archive_row("bad.csv", "m_vs\n1"),
    ]
    return Case(
        {"data_files": files},
        [("a.csv", position, *column) for position, column in enumerate(columns)],
    )


def header_layouts() -> Case:
    quoted_csv = (
        '\N{ZERO WIDTH NO-BREAK SPACE}"' + HEADER.replace(",", '","') + '"\r\nx\r\n\r\n'
    )
    files = [
        make_archive_row("a.csv", csv_file("x", "x"), FEB),
        make_archive_row("b.csv", quoted_csv),
        make_archive_row("c.csv", ", a", MAR),
    ]
    files += [
        make_archive_row("empty.csv", ""),
        make_archive_row("locked.csv", None),
        make_archive_row("d.CSV", csv_file("x")),
    ]
    return Case(
        {"data_files": files},
        [(HEADER.replace(",", "|"), 2, 3, 2, JAN, FEB), ("_c0| a", 1, 0, 0, MAR, MAR)],
    )


def cleaning_funnel() -> Case:
    rows = [
        make_reading(1, 1, m_vs=NAN, temperature=0.0),
        make_reading(None, 1),
        make_reading(1, 1, temperature=-0.0),
    ]
    rows += [
        make_reading(1, 2),
        make_reading(1, 2, source_file="B.csv"),
        make_reading(1, 3, 15_000, 25.0),
        make_reading(1, 4, 29_000),
    ]
    return Case(
        {"readings": rows},
        [("a.csv", 6, 2, 1, 0, 1, 1, 1), ("B.csv", 1, 0, 0, 1, 0, 0, 0)],
    )


def column_profile() -> Case:
    values = [
        (0.0, " 0"),
        (-0.0, "0"),
        (NAN, "NaN"),
        (NAN, "1e999"),
        (None, "-1e1"),
        (2.5, ""),
        (2.5, None),
    ]
    month_end = datetime(2023, 1, 31, 23, 59, 59)
    rows = [
        make_reading(1, 1, m_vs=m_vs, altitude=altitude, loaded_at=month_end)
        for m_vs, altitude in values
    ]
    expected = [
        ("2023-01", "m_vs", 1, 4, 2, 2, 3, 0.0, 2.5),
        ("2023-01", "altitude", 1, 3, 3, 2, 6, -10.0, 0.0),
        ("2023-02", "m_vs", 0, 1, 0, 0, 1, 1.5, 1.5),
        ("2023-02", "altitude", 1, 0, 0, 0, 0, None, None),
    ]
    return Case(
        {"readings": [*rows, make_reading(1, 1, loaded_at=FEB)]},
        expected,
        "column_name IN ('m_vs', 'altitude')",
    )


def delivery_changes() -> Case:
    old_rows = [make_reading(1, 1)] * 3 + [
        make_reading(
            None, 1, m_vs=NAN, temperature=-0.0, source_file="b.csv", fleet="x"
        )
    ]
    new_rows = [
        make_reading(1, 1),
        make_reading(1, 2),
        make_reading(None, 1, m_vs=NAN, temperature=0.0, source_file="b.csv"),
    ]
    return Case(
        {
            "readings": old_rows,
            "new_readings": [*new_rows, make_reading(1, 1, source_file="A.csv")],
        },
        [
            ("a.csv", "changed", 3, 2, 1, 2),
            ("b.csv", "unchanged", 1, 1, 0, 0),
            ("A.csv", "new", 0, 1, 1, 0),
        ],
    )


def timestamp_conflicts() -> Case:
    rows = [
        make_reading(1, 1),
        make_reading(1, 1, source_file="A.csv", fleet="x"),
        make_reading(1, 3),
        make_reading(1, 3, m_vs=0.0),
    ]
    rows += [
        make_reading(1, 2),
        make_reading(1, 2, 25_000),
        make_reading(1, 2, m_vs=2.0),
        make_reading(2, 2),
    ]
    return Case(
        {"readings": rows},
        [(1, 1, 2, 1, 2, 600.0, 600.0), (1, 2, 3, 3, 1, 500.0, 600.0)],
    )


def late_readings() -> Case:
    rows = [
        make_reading(1, 100),
        make_reading(1, 50),
        make_reading(1, 900, energy=0),
        make_reading(2, 1, loaded_at=FEB),
    ]
    rows += [make_reading(1, time, loaded_at=FEB) for time in (100, 99, 30, 30, 200)]
    return Case(
        {"readings": rows},
        [(date(2023, 1, 1), 2, 0, 0, None), (date(2023, 2, 1), 6, 3, 1, 70)],
    )


def reporting_gaps() -> Case:
    start, end = 1 + DAY, 2 + 2 * DAY
    rows = [
        make_reading(1, 1),
        make_reading(1, start),
        make_reading(1, end, 30_500),
        make_reading(2, -(2**63)),
        make_reading(2, 2**63 - 1),
    ]
    rows += [
        make_reading(1, time, m_vs=None)
        for time in (start, start + 1, start + 1, end - 1, end)
    ]
    return Case(
        {"readings": rows},
        [(1, start, end, -10.0, 3), (2, -(2**63), 2**63 - 1, 0.0, 0)],
    )


def frozen_gauge_runs() -> Case:
    rows = [
        make_reading(1, time, vehicle_speed_kph="NaN")
        for time in (1, 2, 3, 4, 4, 9 * DAY)
    ]
    rows += [make_reading(2, time) for time in (1, 2, 3, 4, 4)]
    rows += [
        make_reading(
            2, time, charge=51.0, vehicle_speed_kph=" .5 " if time == 7 else "0"
        )
        for time in range(5, 10)
    ]
    return Case(
        {"readings": rows},
        [(1, 1, 9 * DAY, 6, 30_000, 50.0, False), (2, 5, 9, 5, 30_000, 51.0, True)],
    )


def fill_missing_temperature() -> Case:
    temperatures = [
        (100, 0.0),
        (100, 5.0),
        (100, None),
        (200, NAN),
        (500, 8.0),
        (4_100, None),
        (4_101, None),
    ]
    return Case(
        {
            "readings": [
                make_reading(1, time, energy=None, temperature=value)
                for time, value in temperatures
            ]
        },
        [
            (1, 200, 2.0, "interpolated"),
            (1, 4_100, 8.0, "nearest"),
            (1, 4_101, None, "none"),
        ],
    )


def time_weighted_report() -> Case:
    rows = [
        make_reading(1, 10),
        make_reading(1, 11, 29_500),
        make_reading(1, 11, 29_500),
        make_reading(1, 20, 29_500),
    ]
    rows += [make_reading(1, 50, 29_800, temperature=20.0)]
    expected = [
        ("m_vs", 1.5, 3, 40, 0.1),
        ("temperature", 10.0, 2, 10, 1.0),
        ("temperature", 20.0, 1, 30, -0.2),
    ]
    return Case({"readings": rows}, expected)


def rate_by_temperature_band() -> Case:
    rows = (
        readings_with_rate(1, 3, temperature=-0.5)
        + readings_with_rate(2, -1, temperature=-5.0)
        + readings_with_rate(3, 2, temperature=5.0)
    )
    expected = [
        (-5.0, 2, 2, 1.0, math.sqrt(8), 2.0, 0.5),
        (5.0, 1, 1, 2.0, None, None, 1.0),
    ]
    return Case(
        {"readings": rows + readings_with_rate(4, 0, temperature=4.9)}, expected
    )


def rate_by_m_vs_decile() -> Case:
    values = [-1.0, 2.0, *[3.0] * 8, 4.0]
    rows = [
        row
        for unit, m_vs in enumerate(values, start=1)
        for row in readings_with_rate(unit, unit, m_vs=m_vs)
    ]
    return Case(
        {"readings": rows},
        [(1, -1.0, 2.0, 2, 1.5), (2, 3.0, 3.0, 8, 6.5), (10, 4.0, 4.0, 1, 11.0)],
    )


def rate_grid() -> Case:
    rows = [
        *readings_with_rate(1, 1),
        make_reading(1, 3, 29_850, m_vs=9.9),
        *readings_with_rate(2, 9, m_vs=-0.1),
    ]
    cells = [(0.0, 2, 1, 1.5), (-10.0, 1, 1, 9.0), (None, 3, 2, 4.0)]
    return Case(
        {"readings": rows}, [(band, *cell) for band in (10.0, None) for cell in cells]
    )


def rate_by_fleet_week() -> Case:
    rows = (
        readings_with_rate(1, 1, WEEK - 1, fleet=" ÖSTRA ")
        + readings_with_rate(2, 2, fleet="Östra")
        + readings_with_rate(4, 7)
    )
    rows += readings_with_rate(3, 6, WEEK, fleet="zed") + readings_with_rate(
        3, 6, WEEK, fleet="östra"
    )
    return Case(
        {"readings": rows},
        [("östra", 0, 2, 1.5, 1.5), ("östra", 1, 1, 6.0, 3.0), ("", 0, 1, 7.0, 7.0)],
    )


def rate_by_other_signals() -> Case:
    rows = readings_with_rate(1, 1, vehicle_speed_kph="9") + readings_with_rate(
        1, 1, vehicle_speed_kph=" 10 ", altitude="-1"
    )
    rows += readings_with_rate(
        2, 3, vehicle_speed_kph="19.9", altitude="NaN", hvac_cycle_wh="0"
    )
    expected = [
        ("vehicle_speed_kph", 10.0, 2, 2.0),
        ("altitude", -100.0, 1, 1.0),
        ("hvac_cycle_wh", 0.0, 1, 3.0),
    ]
    return Case({"readings": rows}, expected)


def robust_rate_by_temperature() -> Case:
    twenty_rate_rows = [
        row for rate in [*range(1, 20), 500] for row in readings_with_rate(rate, rate)
    ]
    nineteen_rate_rows = [
        row
        for i, rate in enumerate([1] * 18 + [20])
        for row in readings_with_rate(100 + i, rate, temperature=20.0)
    ]
    expected = [(10.0, 20, 5.75, 10.5, 15.25, 10.5), (20.0, 19, 1.0, 1.0, 1.0, 2.0)]
    return Case({"readings": twenty_rate_rows + nineteen_rate_rows}, expected)


def unit_daily_capacity() -> Case:
    rows = [
        make_reading(1, 1),
        make_reading(1, DAY - 1, 29_000),
        reading_on_day(1, 29, 532),
        make_reading(1, 30 * DAY, 27_000),
    ]
    expected = [
        (1, 0, 2, 590.0, 590.0, None),
        (1, 29, 1, 532.0, 561.0, 2.0),
        (1, 30, 1, 540.0, 536.0, -8.0),
    ]
    return Case({"readings": rows}, expected)


def unit_state_of_health() -> Case:
    rows = [
        reading_on_day(1, day, capacity)
        for day, capacity in ((-1, 700), (3, 500), (4, 600), (90, 250))
    ]
    rows += [reading_on_day(2, 1, 5), reading_on_day(2, 2, -5)]
    return Case(
        {"readings": rows},
        [(1, 4, -1, 90, 600.0, 450.0, 0.75), (2, 2, 1, 2, 0.0, 0.0, None)],
    )


def fastest_fading_units() -> Case:
    rows = [
        reading_on_day(unit, day, capacity)
        for unit in range(1, 12)
        for day, capacity in ((0, 500), (30, 350))
    ]
    rows += [
        reading_on_day(20, 0, 500, fleet="z"),
        reading_on_day(20, 1, 500, fleet=" B"),
        reading_on_day(20, 1, 500, fleet="a"),
    ]
    rows += [
        reading_on_day(20, 50, 750, fleet=" "),
        reading_on_day(21, 0, 500),
        reading_on_day(21, 29, 1),
    ]
    rows += [reading_on_day(22, 0, -5), reading_on_day(22, 40, 9)]
    return Case(
        {"readings": rows},
        [
            *(("", unit, unit, 30, 0.01) for unit in range(1, 11)),
            ("b", 1, 20, 50, -0.01),
        ],
    )


def capacity_by_mileage() -> Case:
    samples = [
        (1, 0, 500, "0"),
        (1, 1, 450, "9999999"),
        (1, 2, 400, "9"),
        (1, 2, 400, " 1e7"),
        (1, 3, 250, "5"),
    ]
    samples += [(2, 0, 300, "1"), (2, 1, 240, "2"), (3, 0, -1, "1")]
    return Case(
        {
            "readings": [
                reading_on_day(unit, day, capacity, odometer_distance_m=odometer)
                for unit, day, capacity, odometer in samples
            ]
        },
        [(0.0, 4, 2, 0.85), (10_000.0, 1, 1, 0.8)],
    )


def temperature_exposure() -> Case:
    rows = [
        make_reading(1, 100),
        make_reading(1, 1_900, charge=40.0),
        make_reading(1, 1_900, charge=41.0, temperature=30.0),
    ]
    rows += [
        make_reading(1, 2_500, charge=80.0),
        make_reading(1, 4_301),
        make_reading(1, 4_901, temperature=-1.0),
    ]
    return Case(
        {"readings": rows}, [(1, 10.0, 2_400, 0.8, 50.0), (1, -5.0, 600, 0.2, 50.0)]
    )


def loss_per_cycle() -> Case:
    samples = [
        (1, 100),
        (1_801, 75),
        (3_602, 50),
        *((3_603 + offset, 100) for offset in range(23)),
    ]
    rows = [
        make_reading(1, time, charge * (600 - i), float(charge))
        for i, (time, charge) in enumerate(samples)
    ]
    return Case(
        {"readings": [*rows, make_reading(2, 1)]},
        [(1, 0.25, 1.0, 4.0), (2, 0.0, 0.0, None)],
    )


def charge_sessions() -> Case:
    samples = [
        (DAY - 10, 100, 50.0),
        (DAY + 1_790, 200, 50.0),
        (DAY + 1_800, 300, 51.0),
        (DAY + 1_810, 400, 52.0),
    ]
    samples += [
        (DAY + 3_611, 500, 53.0),
        (DAY + 3_612, 600, 54.0),
        (DAY + 3_613, 700, 55.0),
        (DAY + 3_614, 800, 54.0),
    ]
    rows = [make_reading(1, *sample) for sample in samples] + [
        make_reading(2, time, min(time, 4)) for time in range(1, 6)
    ]
    return Case(
        {"readings": rows},
        [(1, DAY - 10, DAY + 1_810, 3, 300, 2.0, 150.0), (2, 1, 4, 3, 3, 0.0, None)],
    )


def trip_energy() -> Case:
    samples = [
        (1, 900, 10.0, "1000"),
        (900, 1, 90.0, "N/A"),
        (1_801, 800, 20.0, " 1500 "),
        (1_802, 700, 60.0, "3e3"),
    ]
    samples += [
        (3_603, 600, 1.0, "4000"),
        (3_604, 600, 2.0, "5"),
        (3_605, 610, 4.0, "505"),
        (3_606, 500, 9.0, "505"),
    ]
    rows = [
        make_reading(1, time, energy, 50.0, temperature, odometer_distance_m=odometer)
        for time, energy, temperature, odometer in samples
    ]
    expected = [
        (1, 1, 1_802, 2_000.0, 200, 100.0, 30.0),
        (1, 3_604, 3_605, 500.0, -10, -20.0, 3.0),
    ]
    return Case({"readings": rows}, expected)


QUERIES = get_all_queries()
CASES = {
    name: make_case() for name, make_case in list(globals().items()) if name in QUERIES
}


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    """Run the cases concurrently, since a single query on such small tables leaves most cores idle."""
    root = tmp_path_factory.mktemp("by_hand")

    def run_case(name: str) -> pa.Table:
        (root / name).mkdir()
        for table_name, rows in CASES[name].tables.items():
            pq.write_table(
                pa.Table.from_pylist(rows, SCHEMAS[table_name]),
                root / name / f"{table_name}.parquet",
            )
        return (
            QUERIES[name](spark, str(root / name)).filter(CASES[name].shown).toArrow()
        )

    with ThreadPoolExecutor(6) as pool:
        yield {name: pool.submit(run_case, name) for name in CASES}


@pytest.mark.parametrize("name", CASES)
def test_query_matches_manually_calculated_rows(results, name):
    assert_same_rows(results[name].result(), CASES[name].expected)
