"""List and read directories of text files using Spark's built-in file sources.

A listing is a DataFrame with one ``uri`` per file. Executors fetch each file's first line for validation, and Spark's
file sources then read the selected files. Those sources silently skip empty files, names that start with an underscore
or a dot, and directories. A skipped file must still be validated and can supersede an earlier one, so a separate scan
finds these entries, and hidden files are read through copies with non-hidden names.

Passing explicit paths to a source collects each file's name and status on the driver. When there are too many small
files for that, executors read their contents directly from the URIs in the listing.
"""

import hashlib
import io
import shutil
import threading
import uuid
from collections import defaultdict
from collections.abc import Iterator, Sequence
from contextlib import contextmanager, suppress
from functools import partial, reduce
from itertools import batched, chain
from urllib.parse import unquote

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import BinaryType, StructField, StructType

from cellfade.settings import CSV_BLOCK_BYTES, MAX_BROADCAST_ROWS, MAX_NAMED_FILES
from cellfade.sources import archives, filesystem
from cellfade.workspace import materialize, work_folder

# Matches a relative URI containing a name that Spark's sources skip, or a colon, which Hadoop's readers fail on.
_HIDDEN_PATH_PATTERN = r"/[._]|\._COPYING_(/|$)|:"
_ENTRY_SCHEMA = pa.schema({"uri": "string", "n_bytes": "int64", "modified_ms": "int64"})
_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length long, content binary"
)
_FILE_PATH_EXPR = "_metadata.file_path AS _read_as"
_ENTRIES_PER_BATCH = 4096
_BYTES_PER_BATCH = 4 * 1024 * 1024
_BYTES_PER_TASK = 64 * 1024 * 1024
_LISTING_PARALLELISM_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
_IGNORE_LOCALITY_KEY = "spark.sql.sources.ignoreDataLocality"
_settings_lock = threading.Lock()


def list_folder(spark: SparkSession, folder: str) -> DataFrame:
    """List a directory's children: ``path``, ``uri``, ``modified_at`` and ``n_bytes`` (null for a subdirectory)."""
    return _list(spark, folder, recursive=False)


def list_tree(spark: SparkSession, location: str) -> DataFrame:
    """Recursively list the files under ``location``, which may also be a single file."""
    return _list(spark, location, recursive=True)


def watch_folder(spark: SparkSession, folder: str, **options: str | int) -> DataFrame:
    """Stream the visible files that appear at any depth under a directory, passing ``options`` to the file source.

    The source lists each batch's files using the config of the session that created it, so it is created in an
    isolated session and exposed to the caller's session through a global temp view.
    """
    source_session = spark.newSession()
    for key, value in (
        spark.conf.getAll | _listing_settings(spark)
    ).items() - source_session.conf.getAll.items():
        # Application-wide configs can't be set on a session, which shares them anyway.
        with suppress(AnalysisException):
            source_session.conf.set(key, value)
    reader = (
        source_session.readStream.format("binaryFile")
        .schema(_BINARY_FILE_SCHEMA)
        .options(recursiveFileLookup=True, **options)
    )
    view_name = f"cellfade_{uuid.uuid4().hex}"
    list_visible_entries(
        reader.load(filesystem.escape_glob(folder)), folder
    ).createGlobalTempView(view_name)
    try:
        entries = spark.readStream.table(
            f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        spark.catalog.dropGlobalTempView(view_name)
    return _coalesce_listing(entries)


def list_visible_entries(files: DataFrame, location: str) -> DataFrame:
    """Build a listing from a ``binaryFile`` source on ``location``, excluding what ``list_skipped_entries`` covers."""
    fields = (
        "file_path AS uri",
        "file_size AS n_bytes",
        "file_modification_time AS modified",
    )
    entries = files.selectExpr(*(f"_metadata.{field}" for field in fields))
    entries = entries.withColumn("modified_ms", F.unix_millis("modified"))
    return _as_listing(entries, filesystem.to_uri(files.sparkSession, location)).where(
        "n_bytes > 0 AND NOT is_hidden"
    )


def list_skipped_entries(
    spark: SparkSession, location: str, recursive: bool = False
) -> DataFrame | None:
    """List empty and hidden files, plus subdirectories unless ``recursive``. Return None if there are none."""
    root = filesystem.to_uri(spark, location)
    levels = [
        _scan_skipped_entries(
            spark.range(1, numPartitions=1).select(F.lit(root).alias("uri")), root
        )
    ]
    while (
        recursive
        and not (subdirs := levels[-1].where("n_bytes IS NULL").select("uri")).isEmpty()
    ):
        levels.append(
            _scan_skipped_entries(
                subdirs.repartition(spark.sparkContext.defaultParallelism), root
            )
        )
    skipped_entries = reduce(DataFrame.union, levels)
    if recursive:
        skipped_entries = skipped_entries.where("n_bytes IS NOT NULL")
    return None if skipped_entries.isEmpty() else skipped_entries


def first_line(uri: Column) -> Column:
    """Read a file's first line, with no length limit. Null if ``uri`` is null or the file can't be opened."""

    @F.arrow_udf("string")
    def read_first_line(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        resolve = filesystem.task_resolver()

        def read_line(uri: str) -> str | None:
            fs, path = resolve(unquote(uri))
            try:
                with io.BufferedReader(fs.open_input_file(path)) as stream:
                    return (
                        stream.readline().removesuffix(b"\n").decode(errors="replace")
                    )
            except OSError:
                return None

        for uris in batches:
            yield pa.array(
                [uri and read_line(uri) for uri in uris.to_pylist()], pa.string()
            )

    return read_first_line(uri)


def lines_after_first(
    files: DataFrame, keep_cols: Sequence[str], numbered: bool
) -> DataFrame:
    """Read each ``line`` after the first of the listed files, with ``keep_cols`` and, if ``numbered``, ``line_no``.

    Small files are read whole, and large ones in splits.
    """
    spark = files.sparkSession
    is_small = F.col("n_bytes") <= CSV_BLOCK_BYTES.of(spark)
    n_small_files, n_bytes = (
        files.where(is_small).agg(F.count("*"), F.sum("n_bytes")).first()
    )
    if n_small_files <= MAX_NAMED_FILES.of(spark):
        return _read_lines_by_path(files, keep_cols, numbered)
    n_partitions = max(
        spark.sparkContext.defaultParallelism, n_bytes // _BYTES_PER_TASK
    )
    small_files = (
        files.where(is_small)
        .select(F.col("uri").alias("_read_as"), *keep_cols)
        .repartition(n_partitions)
    )
    contents = small_files.mapInArrow(
        _content_batches,
        StructType([*small_files.schema, StructField("content", BinaryType())]),
    )
    archive = contents.withColumn("content", F.col("content").cast("string"))
    lines = archives.lines_after_first(archive, keep_cols, numbered, are_small=True)
    return lines.union(_read_lines_by_path(files.where(~is_small), keep_cols, numbered))


def _content_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add each file's bytes as ``content``, buffering only a few megabytes at a time."""
    resolve = filesystem.task_resolver()
    for batch in batches:
        contents, n_bytes = [], 0
        for end, uri in enumerate(batch["_read_as"].to_pylist(), start=1):
            fs, path = resolve(unquote(uri))
            with fs.open_input_file(path) as stream:
                contents.append(stream.read())
            n_bytes += len(contents[-1])
            if n_bytes >= _BYTES_PER_BATCH or end == len(batch):
                yield batch[end - len(contents) : end].append_column(
                    "content", pa.array(contents, pa.binary())
                )
                contents, n_bytes = [], 0


def _read_lines_by_path(
    files: DataFrame, keep_cols: Sequence[str], numbered: bool
) -> DataFrame:
    """Read lines by passing explicit file paths to Spark's sources.

    File metadata is attached with a broadcast join. If the file count exceeds the broadcast limit L, only files with
    over 1/L of the total bytes use it. The rest are too small to cause skew and use a shuffle join.
    """
    spark = files.sparkSession
    staging_dir = work_folder(spark, "unhidden")
    staged_uri = F.concat(
        F.lit(f"{filesystem.to_uri(spark, staging_dir)}/"), F.sha2("uri", 256)
    )
    files = files.withColumn(
        "_read_as", F.when(F.col("is_hidden"), staged_uri).otherwise(F.col("uri"))
    )
    file_rows = files.select("_read_as", "n_bytes", "is_hidden").collect()
    if any(file.is_hidden for file in file_rows):
        _copy(files.where("is_hidden"), filesystem.make_folder(spark, staging_dir))

    broadcast_limit = MAX_BROADCAST_ROWS.of(spark)
    block_bytes = CSV_BLOCK_BYTES.of(spark)
    size_threshold = (
        sum(file.n_bytes for file in file_rows) // broadcast_limit
        if len(file_rows) > broadcast_limit
        else -1
    )
    uris_by_strategy = defaultdict(list)
    for uri, n_bytes, _ in file_rows:
        uris_by_strategy[n_bytes > size_threshold, n_bytes > block_bytes].append(uri)

    def read_group(is_broadcast: bool, is_split: bool, uris: list[str]) -> DataFrame:
        metadata = (
            F.broadcast(files.where(f"n_bytes > {size_threshold}"))
            if is_broadcast
            else files
        ).select("_read_as", *keep_cols)
        if is_split:
            lines = (_read_numbered_lines if numbered else _read_lines)(
                spark, uris
            ).join(metadata, "_read_as")
            return lines.select(*keep_cols, *["line_no"] * numbered, "line")
        contents = _load(spark, spark.read.format("binaryFile"), uris).selectExpr(
            _FILE_PATH_EXPR, "string(content)"
        )
        return archives.lines_after_first(
            contents.join(metadata, "_read_as"), keep_cols, numbered, are_small=True
        )

    line_dfs = [
        read_group(*strategy, uris) for strategy, uris in uris_by_strategy.items()
    ] or [read_group(True, False, [])]
    return reduce(DataFrame.union, line_dfs)


def _list(spark: SparkSession, location: str, recursive: bool) -> DataFrame:
    location = filesystem.require_exists(spark, location, "input")
    # Recursive lookup stops Spark from inferring partitions from subdirectory names.
    with _override_conf(spark, _listing_settings(spark)):
        files = spark.read.load(
            filesystem.escape_glob(location), "binaryFile", recursiveFileLookup=True
        )
    entries = list_visible_entries(files, location)
    if not recursive:
        entries = entries.where(~F.col("path").contains("/"))
    if (
        skipped_entries := list_skipped_entries(spark, location, recursive)
    ) is not None:
        entries = entries.union(skipped_entries)
    return _coalesce_listing(entries)


def _coalesce_listing(entries: DataFrame) -> DataFrame:
    """Coalesce a listing, since the source sizes its partitions for file contents that a listing never reads."""
    return entries.coalesce(entries.sparkSession.sparkContext.defaultParallelism)


def _scan_skipped_entries(directories: DataFrame, root: str) -> DataFrame:
    """List directories on the executors and materialize their subdirectory, empty file and hidden file entries."""
    entries = _as_listing(
        directories.mapInArrow(_entry_batches, from_arrow_schema(_ENTRY_SCHEMA)), root
    )
    return materialize(entries.where("is_hidden OR n_bytes IS NULL OR n_bytes = 0"))


def _entry_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    resolve = filesystem.task_resolver()
    uris = (uri for batch in batches for uri in batch["uri"].to_pylist())
    for rows in batched(
        chain.from_iterable(filesystem.list_entries(resolve, uri) for uri in uris),
        _ENTRIES_PER_BATCH,
    ):
        yield pa.record_batch(list(zip(*rows)), schema=_ENTRY_SCHEMA)


def _as_listing(entries: DataFrame, root: str) -> DataFrame:
    """Build a listing whose ``path`` is the decoded ``uri`` relative to ``root``, or the base name for the root itself."""
    uri_suffix = F.substr("uri", F.lit(len(root.rstrip("/")) + 1))
    relative_uri = (
        F.when(F.col("uri") == root, root[root.rindex("/") :])
        .otherwise(uri_suffix)
        .alias("relative")
    )
    return entries.select("*", relative_uri).selectExpr(
        "url_decode(replace(substr(relative, 2), '+', '%2B')) AS path",
        "uri",
        "timestampadd(MILLISECOND, modified_ms, timestamp_ntz'1970-01-01') AS modified_at",
        "n_bytes",
        f"relative RLIKE r'{_HIDDEN_PATH_PATTERN}' AS is_hidden",
    )


def _read_lines(spark: SparkSession, uris: list[str]) -> DataFrame:
    """Read lines with the CSV source, which drops each file's header. A newline delimiter keeps the lines unsplit."""
    reader = (
        spark.read.format("csv")
        .schema("line string")
        .options(header=True, lineSep="\n", sep="\n", quote="")
    )
    return _load(spark, reader, uris).selectExpr(_FILE_PATH_EXPR, "line")


def _read_numbered_lines(spark: SparkSession, uris: list[str]) -> DataFrame:
    """Read non-header lines, numbered within each file split and offset by the line counts of the preceding splits."""
    lines = _load(
        spark, spark.read.format("text").option("lineSep", "\n"), uris
    ).selectExpr(
        _FILE_PATH_EXPR, "_metadata.file_block_start AS _split", "value AS line"
    )
    split_key = ["_read_as", "_split"]
    line_offset = F.sum("count").over(
        Window.partitionBy("_read_as").orderBy("_split")
    ) - F.col("count")
    offsets = (
        lines.groupBy(*split_key)
        .count()
        .select(*split_key, line_offset.alias("_n_before"))
    )
    row_number = F.row_number().over(Window.partitionBy(*split_key).orderBy("_place"))
    lines_with_offsets = lines.withColumn(
        "_place", F.monotonically_increasing_id()
    ).join(offsets, split_key)
    return lines_with_offsets.withColumn(
        "line_no", F.col("_n_before") + row_number
    ).where("line_no > 1")


def _load(spark: SparkSession, reader: DataFrameReader, uris: list[str]) -> DataFrame:
    with _override_conf(spark, _listing_settings(spark, to_read=True)):
        return reader.load([filesystem.escape_glob(unquote(uri)) for uri in uris])


def _listing_settings(spark: SparkSession, to_read: bool = False) -> dict[str, str]:
    """Return config overrides for file listing, which by default runs one task per path and fetches block locations.

    One task per core is enough, and data locality matters only if the source will read the files (``to_read``).
    """
    parallelism_conf = {
        _LISTING_PARALLELISM_KEY: str(spark.sparkContext.defaultParallelism)
    }
    return (
        parallelism_conf
        if to_read
        else parallelism_conf | {_IGNORE_LOCALITY_KEY: "true"}
    )


@contextmanager
def _override_conf(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    with _settings_lock:
        previous_settings = {key: spark.conf.get(key, None) for key in settings}
        for key, value in settings.items():
            spark.conf.set(key, value)
        try:
            yield
        finally:
            for key, value in previous_settings.items():
                if value is None:
                    spark.conf.unset(key)
                else:
                    spark.conf.set(key, value)


def _copy(files: DataFrame, folder: str) -> None:
    """Copy files into a directory, renaming each copy to the SHA-256 of its source URI once it is complete."""
    copied_files = files.select("uri").mapInArrow(
        partial(_copy_batches, folder=folder), "uri string"
    )
    copied_files.write.format("noop").mode("append").save()


def _copy_batches(
    batches: Iterator[pa.RecordBatch], folder: str
) -> Iterator[pa.RecordBatch]:
    resolve = filesystem.task_resolver()
    target_fs, target_dir = resolve(folder)
    for batch in batches:
        for uri in batch["uri"].to_pylist():
            (source_fs, source_path), temp_path = (
                resolve(unquote(uri)),
                f"{target_dir}/.{uuid.uuid4().hex}",
            )
            with source_fs.open_input_file(
                source_path
            ) as source, target_fs.open_output_stream(temp_path) as sink:
                shutil.copyfileobj(source, sink)
            target_fs.move(
                temp_path, f"{target_dir}/{hashlib.sha256(uri.encode()).hexdigest()}"
            )
        yield batch
