"""Streaming jobs that ingest readings from a watched directory of CSV files and deduplicate them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cellfade.functions.battery import epoch_day
from cellfade.functions.csv_text import is_data_file
from cellfade.operators.cleaning import clean
from cellfade.operators.scopes import filter_to_matching_days
from cellfade.schema import DAY, READING_SCHEMA, REQUIRED_NAMES, SOURCE_FILE, TIME, UNIT
from cellfade.sources import csv_files, filesystem, folders
from cellfade.sources.stored_table import StoredTable
from cellfade.sources.tables import empty_table
from cellfade.streaming.job import UNLIMITED_FILE_AGE, StreamJob
from cellfade.workspace import materialize

_FILES_SCHEMA = "path string, uri string, n_bytes long, is_hidden boolean"
_REJECTS_SCHEMA = "path string, status string, missing string, n_bytes long"


class FolderStream(StreamJob):
    """Ingest the valid rows of each new CSV file in a directory exactly once, regardless of its header layout.

    Spark's file source only tracks which files are new, and never reports empty files, hidden files or directories. A
    rate source therefore forces a batch on every trigger, which ingests any such entries not yet in ``overlooked``.
    """

    def __init__(self, spark: SparkSession, location: str, data_folder: str):
        super().__init__(spark, location)
        self.data_folder = filesystem.require_exists(spark, data_folder, "data folder")
        output_schema = StructType(
            [*StructType.fromDDL(f"{SOURCE_FILE} string"), *READING_SCHEMA]
        )
        self.overlooked = StoredTable(spark, f"{location}/overlooked", _FILES_SCHEMA)
        self.rows = StoredTable(spark, f"{location}/rows", output_schema)
        self.rejects = StoredTable(spark, f"{location}/rejects", _REJECTS_SCHEMA)
        self.tables = (self.overlooked, self.rows, self.rejects)

    def arrivals(self, files_per_batch: int = 100_000) -> DataFrame:
        """Stream the metadata of new files, plus all-null heartbeat rows from the rate source.

        Recursive lookup stops Spark from inferring partitions from subdirectory names. Nested files are ignored.
        """
        options = {
            "pathGlobFilter": "*.csv",
            "maxFilesPerTrigger": files_per_batch,
            "maxFileAge": UNLIMITED_FILE_AGE,
        }
        files = folders.watch_folder(self.spark, self.data_folder, **options)
        heartbeats = (
            self.spark.readStream.format("rate-micro-batch")
            .option("rowsPerBatch", 1)
            .load()
        )
        return files.unionByName(heartbeats.select(), allowMissingColumns=True)

    def apply(self, batch_df: DataFrame, batch: int) -> None:
        new_files = self._data_files(batch_df)
        new_skipped_entries = self._newly_overlooked()
        if (
            batch not in self.overlooked.batches()
            and new_files.isEmpty()
            and new_skipped_entries.isEmpty()
        ):
            return
        # Commit these first so that a replayed batch ingests the same entries, even if more have appeared since.
        self.overlooked.append(new_skipped_entries, batch)
        validated_files = materialize(
            csv_files.with_validation_status(
                new_files.union(self.overlooked.added(batch))
            )
        )
        self.rows.append(
            csv_files.filter_valid_rows(csv_files.read_typed_rows(validated_files)),
            batch,
        )
        self.rejects.append(csv_files.rejected_files(validated_files), batch)

    def result(self) -> DataFrame:
        return self.rows.read()

    def _newly_overlooked(self) -> DataFrame:
        entries = folders.list_skipped_entries(self.spark, self.data_folder)
        if entries is None:
            return empty_table(self.spark, self.overlooked.schema)
        return self._data_files(entries).join(
            self.overlooked.read(), "path", "left_anti"
        )

    def _data_files(self, entries: DataFrame) -> DataFrame:
        return entries.filter(is_data_file("path")).select(self.overlooked.schema.names)


class DistinctReadingStream(StreamJob):
    """Deduplicate cleaned readings, keeping the first occurrence no matter how late its duplicates arrive.

    The output table is the only state. Duplicates within a batch are combined before the shuffle, and the remaining
    rows are anti-joined against only the stored readings for the same unit-days.
    """

    def __init__(self, spark: SparkSession, location: str):
        super().__init__(spark, location)
        schema = StructType(
            [*READING_SCHEMA, *StructType.fromDDL(f"{SOURCE_FILE} string, {DAY} long")]
        )
        self.table = StoredTable(
            spark, f"{location}/table", schema, sort_by=(DAY, UNIT, TIME)
        )
        self.tables = (self.table,)

    def prepare(self, stream: DataFrame) -> DataFrame:
        return clean(stream).select(
            SOURCE_FILE, *REQUIRED_NAMES, epoch_day().alias(DAY)
        )

    def apply(self, batch_df: DataFrame, batch: int) -> None:
        deduplicated_df = batch_df.groupBy(*REQUIRED_NAMES).agg(
            F.min(SOURCE_FILE).alias(SOURCE_FILE), F.min(DAY).alias(DAY)
        )
        existing_df = self.table.read(
            batch - 1, filter_to_matching_days(batch_df, may_be_crowded=True)
        )
        self.table.append(
            deduplicated_df.join(existing_df, list(REQUIRED_NAMES), "left_anti"), batch
        )

    def result(self) -> DataFrame:
        return self.table.read().drop(DAY)
