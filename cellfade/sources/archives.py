"""Read and unpack archives: tables that store one whole file per row, as ``path`` and ``content``."""

import re
import uuid
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellfade.settings import CSV_BLOCK_BYTES
from cellfade.sources import filesystem

# Matches an empty, "." or ".." path segment. These are not valid file names and may allow path traversal.
_UNSAFE_PATH_SEGMENT = r"(?<![^/])\.{0,2}(?![^/])"


def with_first_line(archive: DataFrame) -> DataFrame:
    """Add each file's first line as ``header`` and the file size as ``n_bytes``. Both are null if ``content`` is."""
    n_bytes = F.octet_length("content").cast("long")
    return archive.withColumns(
        {"header": F.substring_index("content", "\n", 1), "n_bytes": n_bytes}
    )


def lines_after_first(
    archive: DataFrame,
    keep_columns: Sequence[str],
    numbered: bool,
    are_small: bool = False,
) -> DataFrame:
    """Return one row per ``line`` after each file's first, with ``keep_columns`` and, if ``numbered``, ``line_no``.

    Unless ``are_small`` is set, a second scan finds the large files that should be split across tasks.
    """
    blocks = _split_into_blocks(archive, keep_columns, are_small)
    lines = blocks.selectExpr(
        *keep_columns, "first_line_no", "posexplode_outer(lines) AS (place, line)"
    )
    lines = lines.withColumn("line_no", F.expr("first_line_no + place")).filter(
        "line_no > 1"
    )
    return lines.select(*keep_columns, *["line_no"] * numbered, "line")


def has_safe_path() -> Column:
    """Check whether a file can be safely unpacked to its ``path``."""
    return ~F.col("path").rlike(_UNSAFE_PATH_SEGMENT)


def _split_into_blocks(
    archive: DataFrame, keep_columns: Sequence[str], are_small: bool
) -> DataFrame:
    """Split files into blocks with ``keep_columns``, ``lines`` and ``first_line_no``. Only large files are shuffled."""
    spark = archive.sparkSession
    block_bytes = CSV_BLOCK_BYTES.of(spark)
    files = archive.selectExpr(
        *keep_columns,
        "octet_length(content) AS _bytes",
        r"split(content, '\n') AS lines",
    )
    single_block_exprs = [*keep_columns, "lines", "1L AS first_line_no"]
    if are_small:
        return files.selectExpr(*single_block_exprs)
    small_file_blocks = files.filter(f"_bytes <= {block_bytes}").selectExpr(
        *single_block_exprs
    )

    lines_per_block = f"int(ceil(size(lines) * ({block_bytes} / _bytes)))"
    block_sql = f"struct(slice(lines, start, {lines_per_block}) AS lines, bigint(start) AS first_line_no)"
    explode_blocks_sql = f"inline(transform(sequence(1, size(lines), {lines_per_block}), start -> {block_sql}))"
    large_file_blocks = files.filter(f"_bytes > {block_bytes}").selectExpr(
        *keep_columns, explode_blocks_sql
    )
    return small_file_blocks.unionByName(
        large_file_blocks.repartition(
            spark.sparkContext.defaultParallelism, *keep_columns, "first_line_no"
        )
    )


def unpack(archive: DataFrame, folder: str) -> None:
    """Write the archive's files under ``folder`` from the executors.

    Each file is written to a temporary path and then renamed, so a retried task or a streaming reader never sees a
    partial file. A row with null content becomes an empty folder, which is listed but can't be opened as a file.
    """
    root_uri = filesystem.make_folder(archive.sparkSession, folder)

    def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, base_path = filesystem.task_resolver()(root_uri)
        for batch in batches:
            for path, content in zip(batch["path"].to_pylist(), batch["content"]):
                if re.search(_UNSAFE_PATH_SEGMENT, path):
                    raise ValueError(f"Not a plain relative path: {path!r}")
                target_path = f"{base_path}/{path}"
                if not content.is_valid:
                    fs.create_dir(target_path)
                    continue
                parent = target_path.rpartition("/")[0]
                temp_path = f"{parent}/.{uuid.uuid4().hex}.part"
                fs.create_dir(parent)
                with fs.open_output_stream(temp_path) as stream:
                    stream.write(content.as_buffer())
                fs.move(temp_path, target_path)
            yield batch.select(["path"])

    archive.select("path", "content").mapInArrow(
        write_files, "path string"
    ).write.format("noop").mode("append").save()
