"""Landing tables in which a re-uploaded file replaces all existing rows with the same base name."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellfade.operators.columns import select_in_order, conform_to_schema
from cellfade.schema import DECLARED_COLUMNS, HISTORY_SCHEMA, SOURCE_FILE
from cellfade.sources import csv_files, results, uploads
from cellfade.sources.stored_table import FileKeyedTable, StoredTable
from cellfade.workspace import materialize

_VALIDATION_COLUMNS = ("status", "missing", "n_bytes")
_VERSIONS_SCHEMA = (
    f"{SOURCE_FILE} string, uploaded_at timestamp_ntz, upload_id long, path string, "
    "status string, missing string, n_bytes long"
)
_RAW_ROWS_SCHEMA = (
    f"{SOURCE_FILE} string, {', '.join(f'{column.name} string' for column in DECLARED_COLUMNS)}, "
    "extra map<string, string>, undeclared_empty boolean"
)


class IngestBatch(NamedTuple):
    """The CSV ``files`` of one ingest, and those that become current (``winners``) with their validation status."""

    files: DataFrame
    winners: DataFrame


class FileCatalog:
    """Tracks every received version of each file name, so that the latest is current regardless of arrival order."""

    def __init__(self, spark: SparkSession, location: str):
        self.table = StoredTable(spark, location, _VERSIONS_SCHEMA)

    def consider(self, files: DataFrame) -> IngestBatch:
        """Select and validate the files that become current. No other files are opened.

        The latest version supersedes older ones even if it is invalid. A file that equals the current version is
        selected again, so retrying an interrupted ingest repairs it.
        """
        incoming = csv_files.snapshot_listing(uploads.select_csv_files(files))
        key_columns = [SOURCE_FILE, *uploads.VERSION_COLUMNS]
        all_versions = incoming.select(key_columns).unionByName(
            self.table.read().select(key_columns)
        )
        latest_versions = all_versions.groupBy(SOURCE_FILE).agg(
            F.max(uploads.version()).alias("version")
        )
        latest_files = incoming.join(
            latest_versions.select("version"),
            uploads.version() == F.col("version"),
            "left_semi",
        )
        return IngestBatch(
            incoming,
            materialize(
                csv_files.with_validation_status(latest_files, wanted=F.lit(True))
            ),
        )

    def record(self, ingest_batch: IngestBatch, batch_id: int | None = None) -> None:
        """Append a batch's file versions to the catalog after its rows have been landed."""
        key_columns = [SOURCE_FILE, *uploads.VERSION_COLUMNS]
        validated = ingest_batch.winners.select(*key_columns, *_VALIDATION_COLUMNS)
        self.table.append(
            validated.unionByName(
                ingest_batch.files.select(key_columns), allowMissingColumns=True
            ),
            batch_id,
        )

    def current(self) -> DataFrame:
        """Return one row per ``source_file`` with its current version, validation status and version count."""
        versions = (
            self.table.read()
            .groupBy(SOURCE_FILE, *uploads.VERSION_COLUMNS)
            .agg(F.max(F.struct(*_VALIDATION_COLUMNS)).alias("as"))
        )
        return (
            versions.groupBy(SOURCE_FILE)
            .agg(
                F.max(F.struct(*uploads.VERSION_COLUMNS, "as.*")).alias("current"),
                F.count("*").alias("n_versions"),
            )
            .select(SOURCE_FILE, "current.*", "n_versions")
        )


class Landing:
    """A flat table of all uploaded CSV rows, with every value stored as a string."""

    def __init__(self, spark: SparkSession, location: str):
        self.location = location
        self.catalog = FileCatalog(spark, f"{location}/files")
        self.table = FileKeyedTable(spark, f"{location}/rows", _RAW_ROWS_SCHEMA)
        self.tables = (self.catalog.table, self.table)

    def ingest(self, files: DataFrame) -> DataFrame:
        """Ingest uploaded files from a listing or an archive. Idempotent.

        Rejected files are returned and written to a report next to the table. The next ingest replaces that report,
        but the catalog retains all rejects.
        """
        ingest_batch = self.land_rows(files)
        self.catalog.record(ingest_batch)
        rejects = csv_files.rejected_files(ingest_batch.winners)
        results.publish_rejects(rejects, self.location)
        return rejects

    def land_rows(self, files: DataFrame) -> IngestBatch:
        """Replace the rows of the files that become current. This is the first step of ``ingest``.

        A version with no rows still deletes the existing rows for its file name. Other file names are unaffected.
        """
        ingest_batch = self.catalog.consider(files)
        self.table.replace(
            ingest_batch.winners, csv_files.read_raw_rows(ingest_batch.winners)
        )
        return ingest_batch

    def rows(self) -> DataFrame:
        """Return the raw rows of each file's current version."""
        return self.table.read()

    def readings(self) -> DataFrame:
        """Return the typed rows that are valid for analysis."""
        return csv_files.materialize_valid_rows(csv_files.with_types(self.rows()))

    def summary(self) -> DataFrame:
        """Return each file's current version with its row count in the table."""
        counts = self.rows().groupBy(SOURCE_FILE).agg(F.count("*").alias("n_rows"))
        return (
            self.catalog.current().join(counts, SOURCE_FILE, "left").fillna(0, "n_rows")
        )


class History:
    """The typed readings landed so far, for deliveries that arrive as tables instead of CSV files."""

    def __init__(self, spark: SparkSession, location: str):
        self.table = FileKeyedTable(spark, location, HISTORY_SCHEMA)
        self.tables = (self.table,)

    def land(self, delivery: DataFrame) -> None:
        """Replace all existing rows for each ``source_file`` in the delivery. Idempotent."""
        self.table.replace(
            delivery.select(SOURCE_FILE).distinct(),
            conform_to_schema(delivery, HISTORY_SCHEMA),
        )

    def readings(self) -> DataFrame:
        """Return the required columns of each file's latest delivery, materialized if re-reading would be expensive."""
        df = select_in_order(self.table.read())
        return materialize(df) if self.table.is_costly_to_read() else df
