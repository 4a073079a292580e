"""Test publishing and reading results."""

import csv
import re

import pytest

from cellfade import cli
from cellfade.operators.means import DIMENSIONS
from cellfade.plans import queries
from tests.helpers import assert_same_rows, sorted_rows, table, write_files

REPORT_SCHEMA = "dimension string, key double, n_rates long, avg_velocity double"
KEYS = [-273.0, -0.5, 1e-05, 0.5, 2.0, 10.0, 1e22]


def make_report(spark, keys):
    return table(
        spark,
        REPORT_SCHEMA,
        ((dimension, key, 1, key / 3e7) for dimension in DIMENSIONS for key in keys),
    )


def test_read_command_parses_quoted_results_and_reports_unparsed_lines(
    spark, tmp_path, caplog
):
    # The truncated lines and the notes are synthetic test data.
    unparsed_lines = {
        "dimension=m_vs/part-1.csv": [
            '"5.0","6.',
            "7.0",
            "7.0,8.0,many",
            "7.0,8.0,9,10",
        ],
        "dimension=m_vs/notes.txt": ["2023,rerun by hand", "2023,1.5"],
        "elsewhere/part-0.csv": ["1.0,2.0"],
        "text/part-00001": [
            "Row(m_vs=0.7, avg(velocity)=0.12",
            "Row(fleet='North', avg(velocity)=1.0)",
        ],
    }
    files = {
        "dimension=m_vs/part-0.csv": '\N{ZERO WIDTH NO-BREAK SPACE}"m_vs","avg(velocity)"\r\n"3.0","4.0"\r\n\r\n',
        "text/part-00000": "Row(m_vs='0.5', avg(velocity)=1e-05)\n",
        **{name: "\n".join(lines) for name, lines in unparsed_lines.items()},
    }
    cli.main(
        [
            "read",
            write_files(tmp_path / "root", files),
            "--output",
            str(tmp_path / "out"),
        ],
        spark,
    )

    parsed_df, unparsed_df = (
        spark.read.parquet(f"{tmp_path}/{name}")
        for name in ("out", "out/_unread_lines")
    )
    assert sorted_rows(parsed_df) == [
        ("csv", "m_vs", 3.0, 4.0, None),
        ("text", "m_vs", 0.5, 1e-5, None),
    ]
    reported_lines = [
        (row.file_path.rpartition("/root/")[2], row.line)
        for row in unparsed_df.collect()
    ]
    assert_same_rows(
        reported_lines,
        [(name, line) for name, lines in unparsed_lines.items() for line in lines],
    )
    assert "9 lines" in caplog.text


def test_fields_command_parses_results_with_arbitrary_schemas(spark, tmp_path):
    # The truncated and overlong lines are synthetic test data.
    files = {
        "fleets.csv/part-0": "Row(fleet='a, b=(c)', max(x)=None)\r\n\nRow(n='None')\nRow(n='a)\nRow(n=1,m=2)\nRow()\n ",
        "_temporary/part-0.csv": '\N{ZERO WIDTH NO-BREAK SPACE}"a,b",c\r\n"1,5",""\r\n1\r\n1,"2\r\n',
        "_SUCCESS": "",
    }
    cli.main(
        [
            "fields",
            write_files(tmp_path / "root", files),
            "--output",
            str(tmp_path / "out"),
        ],
        spark,
    )
    text_fields = [
        (1, 1, "fleet", "a, b=(c)"),
        (1, 2, "max(x)", None),
        (3, 1, "n", "None"),
        (4, 0, None, "Row(n='a)"),
    ]
    text_fields += [
        (5, 0, None, "Row(n=1,m=2)"),
        (6, 0, None, "Row()"),
        (7, 0, None, " "),
    ]
    csv_fields = [
        (2, 1, "a,b", "1,5"),
        (2, 2, "c", None),
        (3, 0, None, "1"),
        (4, 0, None, '1,"2'),
    ]
    expected = [
        (path, *field)
        for path, fields in zip(files, (text_fields, csv_fields))
        for field in fields
    ]
    assert_same_rows(spark.read.parquet(str(tmp_path / "out")), expected)
