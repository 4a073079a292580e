"""Test numeric parsing and arithmetic helpers. The malformed values are synthetic."""

import math
import re
from decimal import Decimal

from hypothesis import example, given, settings
from hypothesis import strategies as st

from cellfade.functions.numbers import (
    array_median,
    band,
    decimal_value,
    difference,
    floor_div,
    truncated_value,
)
from tests.awkward import NUMERIC_EDGE_CASES
from tests.helpers import table

LONG_MIN, LONG_MAX = -(2**63), 2**63 - 1
EDGE_CASE_STRINGS = [
    *NUMERIC_EDGE_CASES,
    *(
        "30000.0",
        "30000.75",
        "3.0000e+04",
        "-0.9",
        ".5",
        "-.5e1",
        " 12 ",
        "\t12",
        "1 2",
        "+7",
        "-",
        ".",
        "1e-400",
    ),
    *(
        "9007199254740993",
        "9.007199254740993e15",
        "0.99999999999999999999",
        "0" * 400 + "7",
        "9" * 400,
        "0e999",
    ),
    *(
        f"{bound + offset}{fraction}"
        for bound in (LONG_MIN, LONG_MAX)
        for offset in (-1, 0, 1)
        for fraction in ("", ".9")
    ),
]
DECIMAL_LIKE_STRINGS = st.from_regex(
    r" ?[+-]?[0-9]{0,20}\.?[0-9]{0,20}([eEd][+-]?[0-9]{0,2})? ?", fullmatch=True
)


def parse_exact_decimal(text: str) -> Decimal | None:
    is_number = re.fullmatch(
        r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", text.strip(" ")
    )
    return Decimal(text.strip(" ")) if is_number else None


@settings(max_examples=8, deadline=None, database=None, derandomize=True)
@given(st.lists(DECIMAL_LIKE_STRINGS, min_size=20, max_size=60))
@example(EDGE_CASE_STRINGS)
def test_numeric_parsing_matches_python_decimal(spark, raw_values):
    df = table(spark, "cell string", zip(raw_values))
    for text, as_double, as_long in df.select(
        "cell", decimal_value("cell"), truncated_value("cell")
    ).collect():
        number = parse_exact_decimal(text)
        assert as_double == (
            float(number) if number is not None and math.isfinite(number) else None
        ), text
        assert as_long == (
            int(number)
            if number is not None and LONG_MIN <= int(number) <= LONG_MAX
            else None
        ), text


def test_integer_arithmetic_at_long_boundaries(spark):
    values = [LONG_MIN, -86_401, -86_400, -1, 0, 86_399, 2**53 + 1, LONG_MAX]
    df = table(spark, "value long, least long", ((value, LONG_MIN) for value in values))
    rows = df.select(floor_div("value", 86_400), difference("value", "least")).collect()
    assert rows == [(value // 86_400, float(value - LONG_MIN)) for value in values]


def test_band_rounds_down_and_handles_fault_codes(spark):
    df = table(
        spark, "value double", zip([-0.5, 4.999, 5.0, -273.0, 5 * 2.0**70, math.inf])
    )
    assert [value for (value,) in df.select(band("value", 5)).collect()] == [
        -5,
        0,
        5,
        -275,
        5 * 2.0**70,
        math.inf,
    ]


def test_array_median(spark):
    df = table(spark, "values array<double>", zip([[3.0, 1.0, 2.0], [4.0, 1.0], []]))
    assert [value for (value,) in df.select(array_median("values")).collect()] == [
        2.0,
        2.5,
        None,
    ]
