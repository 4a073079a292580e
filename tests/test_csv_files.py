"""Tests for reading folders of CSV files with mixed headers. The malformed files are synthetic."""

import csv
import io
import re
from datetime import datetime
from itertools import product

import pytest
from pyspark.errors import PythonException

from cellfade.functions.csv_text import split_cells
from cellfade.plans import queries
from cellfade.quality import files
from cellfade.schema import READING_SCHEMA, REQUIRED_NAMES, SOURCE_FILE, TIME, UNIT
from cellfade.settings import CSV_BLOCK_BYTES, MAX_NAMED_FILES
from cellfade.sources import archives, csv_files, folders
from cellfade.sources.tables import TABLE_SCHEMAS, load_table
from cellfade.streaming.queries import stream_csv_folder
from cellfade.workspace import materialize
from tests.helpers import (
    HEADER,
    assert_same_rows,
    configured,
    csv_file,
    csv_line,
    sorted_rows,
    table,
    write_files,
)


def validate_files(spark, folder):
    return materialize(
        csv_files.with_validation_status(folders.list_folder(spark, str(folder)))
    )


def reverse_cells(line: str) -> str:
    return ",".join(reversed(line.split(",")))


@pytest.mark.parametrize("quoting", [csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
def test_split_cells_round_trip(spark, quoting):
    rows = [
        list(cells)
        for cells in product(["", " a ", ",", '"', 'a,"b",', "车"], repeat=3)
    ]
    buffer = io.StringIO()
    csv.writer(buffer, quoting=quoting).writerows(rows)
    lines_df = table(spark, "line string", zip(buffer.getvalue().splitlines()))
    assert [
        cells for (cells,) in lines_df.select(split_cells("line")).collect()
    ] == rows


def test_columns_are_resolved_by_header_name(spark, tmp_path):
    line = csv_line(unit=7, time=100, energy="30000.75")
    quoted_header = ",".join(f'"{name}"' for name in HEADER.split(","))
    layouts = {
        "plain.csv": csv_file(line),
        "reversed 100%+(1).csv": f"{reverse_cells(HEADER)}\n{reverse_cells(line)}",
        "_windows.csv": f"\N{ZERO WIDTH NO-BREAK SPACE}{quoted_header}\r\n\r\n{line}\r\n",
        "wide.csv": f',fleet,{HEADER},Latitude\n0,"North, East",{line},,surplus\n',
    }
    typed_df = csv_files.read_typed_rows(
        validate_files(spark, write_files(tmp_path, layouts))
    )
    assert_same_rows(
        typed_df, [(name, 50.0, 10.0, 7, 100, 1.5, 30_000, False) for name in layouts]
    )


def test_every_entry_gets_validation_status(spark, tmp_path):
    entries = {
        "header only.csv": csv_file(),
        "lower.csv": csv_file().replace("unitID", "unitid"),
        "doubled.csv": f"m_vs,{HEADER}\n",
        "empty.csv": "",
        "binary.csv": bytes(range(128, 256)),
        "UPPER.CSV": csv_file(),
        "folder.csv/inside.csv": csv_file(),
    }
    assert_same_rows(
        validate_files(spark, write_files(tmp_path, entries)).select(
            "path", "status", "missing"
        ),
        [
            ("header only.csv", "accepted", None),
            ("lower.csv", "bad_header", "unitID"),
            ("doubled.csv", "bad_header", "m_vs"),
            ("empty.csv", "bad_header", HEADER),
            ("binary.csv", "bad_header", HEADER),
            ("UPPER.CSV", "ignored", None),
            ("folder.csv", "unreadable", None),
        ],
    )


def test_empty_cell_in_undeclared_column_drops_only_that_row(spark, tmp_path):
    csv_with_notes = f"{HEADER},Latitude,note\n{csv_line(1, 1)},,ok\n{csv_line(1, 2)},57.7,\n{csv_line(1, 3)}\n"
    folder = write_files(
        tmp_path,
        {
            "noted.csv": csv_with_notes,
            "plain.csv": csv_file(csv_line(1, 4), csv_line(1, "NaN")),
        },
    )
    assert sorted_rows(
        csv_files.filter_valid_rows(
            csv_files.read_typed_rows(validate_files(spark, folder))
        ).select(TIME)
    ) == [(1,), (4,)]


def test_empty_folder_returns_empty_dataframe_with_reading_schema(spark, tmp_path):
    typed_df = csv_files.read_typed_rows(validate_files(spark, tmp_path))
    assert typed_df.isEmpty()
    assert typed_df.select(*REQUIRED_NAMES).schema == READING_SCHEMA


def test_missing_folder_raises_file_not_found(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="absent"):
        folders.list_folder(spark, str(tmp_path / "absent"))


@pytest.mark.parametrize("split_bytes", [1, 23, 1_000, 5_000])
def test_input_splits_return_each_line_once_with_line_number(
    spark, tmp_path, split_bytes
):
    lines = [
        HEADER,
        *(
            f"{csv_line(1, time)},{'é' * (time % 5)}" if time % 7 else ""
            for time in range(40)
        ),
    ]
    with configured(
        spark,
        dict.fromkeys(
            [CSV_BLOCK_BYTES.key, "spark.sql.files.maxPartitionBytes"], str(split_bytes)
        ),
    ):
        listing_df = folders.list_folder(
            spark, write_files(tmp_path, {"large.csv": "\r\n".join(lines)})
        )
        numbered_rows, unnumbered_rows = (
            sorted_rows(csv_files.read_data_lines(listing_df, [], numbered))
            for numbered in (True, False)
        )
    assert numbered_rows == [
        (line_no, line)
        for line_no, line in enumerate(lines, start=1)
        if line_no > 1 and line
    ]
    assert unnumbered_rows == sorted((line,) for _, line in numbered_rows)


@pytest.mark.parametrize("block_bytes", ["1000", "1000000"])
def test_folder_and_archive_return_same_lines_for_edge_case_content(
    spark, tmp_path, block_bytes
):
    lines = [
        "\t",
        "\x00",
        " ",
        "\r\r",
        "a\rb",
        '"open',
        "#x",
        "\\",
        '""',
        " padded ",
        "a\x00b",
        HEADER,
        "x" * 100_000,
    ]
    contents = {
        name: csv_file(*lines) for name in ("a.csv", "10:30.csv", "_b=1.csv", "._c.csv")
    }
    archive_df = table(spark, "path string, content string", contents.items())
    listing_df = folders.list_folder(
        spark, write_files(tmp_path / "_a folder 100%", contents)
    )
    with configured(spark, {CSV_BLOCK_BYTES.key: block_bytes}):
        assert_same_rows(
            csv_files.read_data_lines(listing_df, ["path"]),
            csv_files.read_data_lines(archive_df, ["path"]),
        )


@pytest.mark.parametrize("numbered", [True, False])
def test_small_files_return_same_lines_when_max_named_files_exceeded(
    spark, tmp_path, numbered
):
    small_files = {
        name: csv_file("a,é\r", "", '"open')
        for name in ("a.csv", "10:30.csv", "_b=1.csv", "c 1%41+[2]#.csv")
    }
    small_files |= {
        "empty.csv": "",
        "binary.csv": b"a\n" + bytes(range(256)),
        "not packed.gz": "a\nb",
    }
    folder = write_files(
        tmp_path / "a folder 100%",
        {**small_files, "large.csv": csv_file(*map(str, range(500)))},
    )
    validated_df = validate_files(spark, folder)
    with configured(spark, {CSV_BLOCK_BYTES.key: "1000"}):
        scanned_df = csv_files.read_data_lines(
            validated_df, ["path", "uri", "names"], numbered
        )
        with configured(spark, {MAX_NAMED_FILES.key: str(len(small_files) - 1)}):
            fetched_df = csv_files.read_data_lines(
                validated_df, ["path", "uri", "names"], numbered
            )
    assert_same_rows(
        *(
            df.withColumn("line", df.line.cast("binary"))
            for df in (fetched_df, scanned_df)
        )
    )
    assert [
        uri.rpartition("/")[2]
        for uri in fetched_df.inputFiles()
        if not uri.endswith(".parquet")
    ] == ["large.csv"]


def test_fetched_files_preserve_metadata_columns_across_batches(spark, tmp_path):
    contents = {f"{i}.csv": f"{'n' * 2**20}\n{i}\n" for i in range(60)}
    listing_df = folders.list_folder(spark, write_files(tmp_path, contents))
    with configured(spark, {MAX_NAMED_FILES.key: "0"}):
        lines_df = csv_files.read_data_lines(listing_df, ["path"])
    assert_same_rows(lines_df, [(f"{i}.csv", str(i)) for i in range(60)])


@pytest.mark.parametrize(
    "query", [stream_csv_folder, queries.scan_csv_mixed_headers, queries.ingest_tree]
)
def test_query_matches_sql_definition_when_max_named_files_exceeded(
    awkward_tables, query
):
    with configured(awkward_tables.spark, {MAX_NAMED_FILES.key: "1"}):
        assert_same_rows(
            awkward_tables.run(query), awkward_tables.defined(query.__name__)
        )


def test_reads_very_long_header(spark, tmp_path):
    content = f"{'n' * 17 * 2**20},{HEADER}\nnote,{csv_line(1, 100)}\n"
    archive_df = csv_files.with_validation_status(
        table(spark, "path string, content string", [("a.csv", content)])
    )
    for validated_df in (
        archive_df,
        validate_files(spark, write_files(tmp_path, {"a.csv": content})),
    ):
        assert sorted_rows(validated_df.select("status")) == [("accepted",)]
        assert sorted_rows(csv_files.read_typed_rows(validated_df)) == [
            ("a.csv", 50.0, 10.0, 1, 100, 1.5, 30_000, False)
        ]


def test_listing_and_read_plans_have_no_python_udfs_or_shuffles(
    spark, tmp_path, capsys
):
    layouts = {
        f"{i}.csv": f"c{i}," + csv_file(f"x,{csv_line(1, i)}") for i in range(40)
    }
    folder = write_files(
        tmp_path, {**layouts, "deep/er/_x.csv": "x", "deep/empty.csv": ""}
    )
    typed_df = csv_files.read_typed_rows(validate_files(spark, folder))
    for df, n_rows in (
        (typed_df, 40),
        (folders.list_folder(spark, folder), 41),
        (folders.list_tree(spark, folder), 42),
    ):
        assert df.count() == n_rows
        df.explain()
        plan = capsys.readouterr().out
        assert not re.search("Python|Arrow|Pandas|Exchange (hash|Round)", plan)
        assert len(re.findall("FileScan (?!parquet)", plan)) == 1


def test_recursive_listing_of_empty_and_hidden_files_is_materialized(spark, tmp_path):
    skipped_files = {
        f"{folder}{name}": ""
        for folder in ("", "a 1%/", "a 1%/é+[2]/")
        for name in ("empty.csv", "%41#?.csv")
    }
    skipped_files |= {"_b/deep/plain.csv": "x", "a 1%/.hidden.csv": "xy"}
    folder = write_files(
        tmp_path, {**skipped_files, "a 1%/plain.csv": "x", ".gone.csv.crc": "x"}
    )
    listing_df = folders.list_skipped_entries(spark, folder, recursive=True)
    assert_same_rows(
        listing_df.select("path", "n_bytes"),
        [(path, len(content)) for path, content in skipped_files.items()],
    )
    assert listing_df.inputFiles()


@pytest.mark.parametrize("name", ["a.csv", "_a.csv"])
def test_lists_and_reads_single_file(spark, tmp_path, name):
    listing_df = folders.list_tree(
        spark, f"{write_files(tmp_path, {name: csv_file('x')})}/{name}"
    )
    assert sorted_rows(csv_files.read_data_lines(listing_df, ["path"])) == [(name, "x")]


def test_unsafe_archive_paths_do_not_affect_results_or_allow_path_traversal(
    spark, tmp_path
):
    content = csv_file(csv_line(1, 100))
    traversal_path = "../" * 12 + f"{tmp_path}/outside.csv"
    paths = ["a.csv", "./old/notes.txt", "x//b.csv", "..", traversal_path]
    archive_df = table(
        spark,
        TABLE_SCHEMAS["upload_files"],
        ((1, datetime(2023, 1, 1), path, content) for path in paths),
    )
    archive_df.write.parquet(str(tmp_path / "upload_files.parquet"))
    archive_df.withColumnRenamed("uploaded_at", "modified_at").write.parquet(
        str(tmp_path / "data_files.parquet")
    )

    for query in (queries.scan_csv_mixed_headers, stream_csv_folder):
        assert sorted_rows(query(spark, str(tmp_path)).select(SOURCE_FILE)) == [
            ("a.csv",)
        ]
    ingested_df = queries.ingest_tree(spark, str(tmp_path)).select("path", "n_rows")
    assert sorted_rows(ingested_df) == [
        (traversal_path, 1),
        ("a.csv", 1),
        ("x//b.csv", 1),
    ]
    assert not (tmp_path / "outside.csv").exists()


def test_every_line_in_folder_is_either_clean_or_quarantined(
    awkward_tables, tight_limits, tmp_path
):
    spark = awkward_tables.spark
    archives.unpack(
        load_table(spark, awkward_tables.folder, "data_files"), str(tmp_path / "data")
    )
    result = files.check_lines(
        validate_files(spark, tmp_path / "data"), str(tmp_path / "out")
    )
    assert_same_rows(result.quarantine, awkward_tables.defined("quarantine_rows"))
    assert_same_rows(
        result.clean.drop("line_no"), awkward_tables.defined("stream_csv_folder")
    )
    line_keys = [
        key for df in result for key in sorted_rows(df.select(SOURCE_FILE, "line_no"))
    ]
    assert (
        len(set(line_keys))
        == len(line_keys)
        == awkward_tables.defined("scan_csv_mixed_headers").num_rows
    )


def test_undeclared_and_duplicate_columns_are_preserved_as_strings(spark):
    content = f"note,fleet,{HEADER},fleet,note,\na,North,{csv_line(' 7', 1)},South,,z\n"
    archive_df = table(
        spark,
        f"path string, {SOURCE_FILE} string, content string",
        [("a.csv", "a.csv", content)],
    )
    row = csv_files.read_raw_rows(csv_files.with_validation_status(archive_df)).first()
    assert (row[UNIT], row.fleet, row.latitude) == (" 7", "North", None)
    assert row.extra == {"note": "a", "fleet#8": "South", "note#9": None, "_c10": "z"}


def test_unpack_rejects_path_traversal(spark, tmp_path):
    with pytest.raises(PythonException, match="Not a plain relative path"):
        archives.unpack(
            table(spark, "path string, content string", [("../out.csv", "")]),
            str(tmp_path / "data"),
        )
    assert not (tmp_path / "out.csv").exists()
