"""User uploads: files and directory trees in which each CSV file is identified by its base name.

An inbox is a directory with one subdirectory per upload, named by ID and UTC timestamp: ``42@2023-05-17T08_00_00``.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cellfade.functions.csv_text import base_name, is_csv
from cellfade.schema import SOURCE_FILE
from cellfade.sources import archives, folders

# Among files with the same base name, the one that sorts last by these columns is the current version.
VERSION_COLUMNS = ("uploaded_at", "upload_id", "path")

_INBOX_PATH = r"(?s)\A(-?[0-9]+)@([^/]+)/(.+)"


def version() -> Column:
    """Return a file's version as a sortable struct."""
    return F.struct(*VERSION_COLUMNS)


def select_csv_files(files: DataFrame) -> DataFrame:
    """Filter to CSV files at any depth and add each file's base name as ``source_file``."""
    return files.filter(is_csv("path")).withColumn(SOURCE_FILE, base_name("path"))


def with_upload_metadata(
    files: DataFrame, upload_id: int | None = None, uploaded_at: datetime | None = None
) -> DataFrame:
    """Add an upload ID and UTC timestamp to the listed files. Files with neither are superseded by any upload."""
    timestamp = F.lit(uploaded_at and uploaded_at.isoformat()).cast("timestamp_ntz")
    return files.withColumns(
        {"upload_id": F.lit(upload_id).cast("long"), "uploaded_at": timestamp}
    )


def list_inbox(spark: SparkSession, inbox: str) -> DataFrame:
    """List the files of all uploads in an inbox, with each ``path`` relative to its upload directory."""
    upload_id, timestamp, path = (
        F.regexp_extract("path", _INBOX_PATH, group) for group in (1, 2, 3)
    )
    version_cols = {
        "upload_id": upload_id.try_cast("long"),
        "uploaded_at": F.translate(timestamp, "_", ":").try_cast("timestamp_ntz"),
        "path": path,
    }
    return (
        folders.list_tree(spark, inbox)
        .filter(F.col("path").rlike(_INBOX_PATH))
        .withColumns(version_cols)
    )


def unpack_inbox(upload_files: DataFrame, inbox: str) -> None:
    """Extract an archive of uploads into an inbox, with one directory tree per upload."""
    timestamp = F.translate(F.col("uploaded_at").cast("string"), " :", "T_")
    path = F.format_string("%d@%s/%s", "upload_id", timestamp, "path")
    archives.unpack(upload_files.withColumn("path", path), inbox)
