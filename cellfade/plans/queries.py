"""Run the batch jobs end to end on a folder of tables.

Archived files are first unpacked to the filesystem. Each job gets a fresh work folder for its tables and results, and
returns the output read back from that folder.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellfade.functions.csv_text import is_data_file
from cellfade.operators.means import health_report
from cellfade.operators.rates import rated
from cellfade.plans import compaction, report
from cellfade.plans.landing import History, Landing
from cellfade.plans.replay import RunHistory
from cellfade.schema import REQUIRED_NAMES, SOURCE_FILE
from cellfade.sources import archives, csv_files, folders, uploads
from cellfade.sources.tables import load_readings, load_table, split_into_periods
from cellfade.workspace import materialize, work_folder

_REPORT_COLUMNS = ("dimension", "key", "avg_velocity")


def _unpack_data_folder(spark: SparkSession, tables_dir: str) -> str:
    """Unpack ``data_files`` into a work folder. Unsafe paths are never data files, so skipping them changes no result."""
    folder = work_folder(spark, "data")
    archives.unpack(
        load_table(spark, tables_dir, "data_files").filter(archives.has_safe_path()),
        folder,
    )
    return folder


def _inbox_files(upload_files: DataFrame) -> DataFrame:
    """Unpack the uploads into an inbox folder and list them under their original paths.

    Uploads are accepted at any path. Suffixing each folder name with ``~`` lets ``./a.csv`` and ``a//b.csv`` be
    unpacked too.
    """
    inbox = work_folder(upload_files.sparkSession, "inbox")
    escaped = upload_files.withColumn("path", F.expr("replace(path, '/', '~/')"))
    uploads.unpack_inbox(escaped.filter(archives.has_safe_path()), inbox)
    return uploads.list_inbox(upload_files.sparkSession, inbox).withColumn(
        "path", F.expr("replace(path, '~/', '/')")
    )


def _ingest_data_folder(spark: SparkSession, tables_dir: str) -> Landing:
    landing = Landing(spark, work_folder(spark, "landing"))
    landing.ingest(
        uploads.with_upload_metadata(
            folders.list_folder(spark, _unpack_data_folder(spark, tables_dir))
        )
    )
    return landing


def list_data_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """List the data folder's top-level CSV files and their sizes, without opening them."""
    entries = folders.list_folder(spark, _unpack_data_folder(spark, tables_dir))
    return entries.filter(is_data_file("path")).select("path", "n_bytes")


def scan_csv_mixed_headers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Read the data folder's CSV files, which differ in columns and column order, into one typed table."""
    validation_results = report.validate_folder(
        spark, _unpack_data_folder(spark, tables_dir), work_folder(spark, "report")
    )
    return csv_files.read_typed_rows(validation_results)


def ingest_tree(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flatten the uploaded folder trees into a landing table, and list the current version of each base name."""
    landing = Landing(spark, work_folder(spark, "landing"))
    landing.ingest(_inbox_files(load_table(spark, tables_dir, "upload_files")))
    accepted = (F.col("status") == csv_files.ACCEPTED).alias("accepted")
    return landing.summary().select(
        SOURCE_FILE, "upload_id", "path", "n_versions", accepted, "n_rows"
    )


def ingest_replace_by_name(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingest the data folder, then the uploads in two batches, replacing files by name. Return the landed rows.

    The second batch is interrupted after its first step and retried, which must not change the result.
    """
    landing = _ingest_data_folder(spark, tables_dir)
    files = materialize(_inbox_files(load_table(spark, tables_dir, "upload_files")))
    *earlier_batches, last_batch = split_into_periods(files, "uploaded_at", 2)
    for batch in earlier_batches:
        landing.ingest(batch)
    landing.land_rows(last_batch)
    landing.ingest(last_batch)
    return landing.rows().select(SOURCE_FILE, *REQUIRED_NAMES)


def replay_refresh_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recompute the temperature result of each past daily or manual run from the rows loaded as of that run."""
    history = RunHistory(spark, work_folder(spark, "runs"))
    history.replay(
        load_readings(spark, tables_dir), load_table(spark, tables_dir, "refresh_runs")
    )
    return history.read()


def compact_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compact the history into weekly partitions by reading time, and summarise each partition."""
    table = compaction.compact_by_week(
        load_readings(spark, tables_dir), work_folder(spark, "compacted")
    )
    return compaction.week_summary(table)
