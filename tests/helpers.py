"""Helpers for building small test inputs and comparing results."""

import json
import math
from contextlib import contextmanager
from datetime import datetime
from pathlib import Path
from unittest.mock import patch

import duckdb
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cellfade.definitions import build_sql_statement
from cellfade.schema import (
    CHARGE,
    ENERGY,
    HISTORY_SCHEMA,
    M_VS,
    REQUIRED_COLUMNS,
    TEMPERATURE,
    TIME,
    UNIT,
)
from cellfade.settings import CSV_BLOCK_BYTES, MAX_BROADCAST_ROWS, MAX_GROUP_ROWS
from cellfade.sources.stored_table import StoredTable

TABLES = ("readings", "new_readings", "data_files", "upload_files", "refresh_runs")
HEADER = ",".join(column.header for column in REQUIRED_COLUMNS)
DAY = 86_400
# Low enough for a few thousand rows to exercise every code path for skewed groups, large lookups and large files.
LOW_LIMITS = {
    MAX_GROUP_ROWS.key: "40",
    MAX_BROADCAST_ROWS.key: "6",
    CSV_BLOCK_BYTES.key: "700",
}


class Warehouse:
    """A directory of Parquet tables that can be queried from both Spark and DuckDB."""

    def __init__(self, spark: SparkSession, folder: Path | str):
        self.spark = spark
        self.folder = str(folder)
        self.database = duckdb.connect()
        for table_name in TABLES:
            self.database.read_parquet(f"{folder}/{table_name}.parquet").create_view(
                table_name
            )

    def run(self, query) -> DataFrame:
        return query(self.spark, self.folder)

    def defined(self, name: str) -> pa.Table:
        """Run the library's SQL statement ``name`` in DuckDB and return the result as an Arrow table."""
        return self.database.sql(build_sql_statement(name)).to_arrow_table()

    def frame(self, name: str) -> pd.DataFrame:
        return self.defined(name).to_pandas()


@contextmanager
def configured(spark: SparkSession, settings: dict[str, str]):
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def stopped_before(stored: StoredTable):
    """Inject a failure at the next write to ``stored`` and assert that the block raises it."""
    original_write = DataFrameWriter.parquet

    def write_or_fail(writer: DataFrameWriter, location: str) -> None:
        if location.startswith(f"{stored.location}/"):
            raise RuntimeError("stopped by the test")
        original_write(writer, location)

    with patch.object(DataFrameWriter, "parquet", write_or_fail), pytest.raises(
        Exception, match="by the test"
    ):
        yield


@contextmanager
def logged_events(spark: SparkSession, folder: Path):
    """Capture the Spark events logged during the block. The yielded list is only populated on exit."""
    jvm, sc, events = spark._jvm, spark._jsc.sc(), []
    folder.mkdir()
    conf = (
        sc.getConf()
        .set("spark.eventLog.compress", "false")
        .set("spark.eventLog.rolling.enabled", "false")
    )
    log_uri = jvm.java.net.URI(folder.as_uri())
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "events", jvm.scala.Option.empty(), log_uri, conf
    )
    listener.start()
    sc.listenerBus().waitUntilEmpty()
    sc.addSparkListener(listener)
    try:
        yield events
    finally:
        sc.listenerBus().waitUntilEmpty()
        sc.removeSparkListener(listener)
        listener.stop()
    events += map(json.loads, (folder / "events").read_text().splitlines())


def task_metrics(events: list[dict]) -> list[dict]:
    return [event["Task Metrics"] for event in events if "Task Metrics" in event]


def make_reading(
    unit, time, energy=30_000, charge=50.0, temperature=10.0, m_vs=1.5, **overrides
) -> dict:
    values = {
        UNIT: unit,
        TIME: time,
        ENERGY: energy,
        CHARGE: charge,
        TEMPERATURE: temperature,
        M_VS: m_vs,
    }
    return {
        "source_file": "a.csv",
        "loaded_at": datetime(2023, 1, 1),
        **values,
        **overrides,
    }


def history(spark: SparkSession, readings) -> DataFrame:
    return spark.createDataFrame(
        pa.Table.from_pylist(list(readings), to_arrow_schema(HISTORY_SCHEMA)),
        HISTORY_SCHEMA,
    )


def table(spark: SparkSession, schema_ddl: str, rows) -> DataFrame:
    schema = StructType.fromDDL(schema_ddl)
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def csv_line(unit, time, energy=30_000, charge=50, temperature=10, m_vs=1.5) -> str:
    return f"{charge},{temperature},{unit},{time},{m_vs},{energy}"


def csv_file(*lines: str) -> str:
    return "".join(f"{line}\n" for line in (HEADER, *lines))


def write_files(folder: Path, files: dict[str, str | bytes]) -> str:
    folder.mkdir(parents=True, exist_ok=True)
    for name, content in files.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_bytes(
            content.encode() if isinstance(content, str) else content
        )
    return str(folder)


def _sort_key(row: tuple) -> list:
    """Sort by non-float values first, so that floating-point error can't reorder rows."""
    exact = [
        (0,) if value is None else (1,) if isinstance(value, float) else (2, value)
        for value in row
    ]
    rounded = [
        math.inf if math.isnan(value) else float(f"{value:.6g}")
        for value in row
        if isinstance(value, float)
    ]
    return [exact, rounded]


def sorted_rows(result) -> list[tuple]:
    """Convert a Spark, Arrow or pandas table, or a list of rows, to tuples in a deterministic order."""
    if isinstance(result, DataFrame):
        result = result.toArrow()
    if isinstance(result, pd.DataFrame):
        result = pa.Table.from_pandas(result, preserve_index=False)
    if isinstance(result, pa.Table):
        result = zip(*(column.to_pylist() for column in result.columns))
    return sorted(map(tuple, result), key=_sort_key)


def assert_same_rows(
    actual, expected, rel_tol: float = 1e-9, abs_tol: float = 1e-13
) -> None:
    """Assert that the rows match, including duplicates, ignoring order and comparing floats within tolerance."""

    def values_match(left, right) -> bool:
        if isinstance(left, float) and isinstance(right, float):
            return math.isclose(left, right, rel_tol=rel_tol, abs_tol=abs_tol) or (
                math.isnan(left) and math.isnan(right)
            )
        return left == right

    actual = sorted_rows(actual)
    expected = sorted_rows(expected)
    for row, expected_row in zip(actual, expected):
        assert len(row) == len(expected_row) and all(
            map(values_match, row, expected_row)
        ), f"got {row}, expected {expected_row}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"
