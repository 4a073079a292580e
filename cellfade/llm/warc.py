"""Read and write WARC 1.1 archives as seekable Zstandard bundles.

An archive is a folder. Its ``bundles`` subfolder holds ``.warc.zst`` files, each written by one task. The Parquet table
``index`` maps every record id to its bundle, frame and offset in that frame, so a lookup reads only one frame. Spark
commits the index, and only bundles listed in it are read, so orphaned files from failed or duplicate tasks are ignored.
"""

import base64
import hashlib
import uuid
from collections.abc import Iterator
from dataclasses import dataclass, field
from datetime import UTC, datetime
from functools import partial
from itertools import chain, groupby
from operator import itemgetter
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from cellfade.llm.corpus import encode_utf8
from cellfade.llm.seekable import SeekableReader, SeekableWriter
from cellfade.operators.skew import join_group_stats, skew_aware_join
from cellfade.sources import filesystem
from cellfade.workspace import materialize

# The standard WARC profile for a revisit whose payload is identical to another record's.
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_URI_SAFE_CHARS = "%:/?#[]@!$&'()*+,;="
_UNKNOWN_URL = "urn:x-unknown"
_DOUBLE_CRLF = b"\r\n\r\n"

_INDEX_SCHEMA = pa.schema(
    {
        "record_id": "string",
        "page_id": "int64",
        "bundle": "string",
        "frame": "int64",
        "offset": "int64",
    }
)
_RECORDS_SCHEMA = pa.schema(
    {
        "record_id": "string",
        "record_type": "string",
        "page_id": "int64",
        "url": "string",
        "refers_to_record": "string",
        "payload_digest": "string",
        "payload": "binary",
    }
)


@dataclass(frozen=True)
class ArchiveConfig:
    """Archive settings. Sizes are in bytes: uncompressed frame, bundle file, and minimum payload to deduplicate."""

    frame_bytes: int = 1024 * 1024
    bundle_bytes: int = 256 * 1024 * 1024
    min_revisit_bytes: int = 0
    level: int = 3
    captured_at: datetime = field(default_factory=lambda: datetime.now(UTC))


def write_archive(
    pages: DataFrame, folder: str, archiving: ArchiveConfig | None = None
) -> None:
    """Write one record per row of ``page_id``, ``url`` and ``html``. The folder must not already contain an archive.

    Among rows with identical payloads, the one with the largest id becomes a ``response``. All others, including exact
    duplicates of that row, become ``revisit`` records that refer to it. Null ids sort lowest, and null HTML is treated
    as empty. Characters not allowed in a URI are percent-encoded. Other columns are ignored.
    """
    archiving = archiving or ArchiveConfig()
    bundles_folder = filesystem.make_folder(pages.sparkSession, f"{folder}/bundles")
    write_partition = partial(
        _write_bundles, folder=bundles_folder, archiving=archiving
    )
    records = _plan_records(pages, archiving.min_revisit_bytes)
    records.mapInArrow(write_partition, from_arrow_schema(_INDEX_SCHEMA)).write.parquet(
        f"{folder}/index"
    )


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read each record's ``record_id``, ``page_id``, ``bundle``, ``frame`` and ``offset`` in the decompressed frame."""
    return spark.read.schema(from_arrow_schema(_INDEX_SCHEMA)).parquet(
        filesystem.escape_glob(f"{folder}/index")
    )


def read_archive(
    spark: SparkSession, folder: str, record_ids: DataFrame | None = None
) -> DataFrame:
    """Read all records, or only those in ``record_ids``. Only the frames that contain them are read.

    The columns are ``record_id``, ``record_type``, ``page_id``, ``url``, ``refers_to_record``, ``payload_digest`` and
    ``payload``, which is null for a revisit. The read fails if a payload doesn't match its digest.
    """
    index = read_index(spark, folder)
    if record_ids is not None:
        index = index.join(record_ids, "record_id", "left_semi")
    # Set the partition count explicitly: the index is far smaller than the data it points to.
    n_partitions = max(
        int(spark.conf.get("spark.sql.shuffle.partitions")), len(index.inputFiles())
    )
    partitioned = index.select("bundle", "frame", "offset").repartitionByRange(
        n_partitions, "bundle", "frame", "offset"
    )
    read_partition = partial(
        _read_bundles, folder=filesystem.qualify(spark, f"{folder}/bundles")
    )
    return partitioned.sortWithinPartitions("bundle", "frame", "offset").mapInArrow(
        read_partition, from_arrow_schema(_RECORDS_SCHEMA)
    )


def list_captures(records: DataFrame) -> DataFrame:
    """Resolve revisits, replacing ``payload`` with ``payload_bytes`` and adding the target page id as ``refers_to``."""
    records = materialize(
        records.withColumn("payload_bytes", F.length("payload").cast("long")).drop(
            "payload"
        )
    )
    responses = records.where("record_type = 'response'")
    revisits = records.where("record_type = 'revisit'").drop("payload_bytes")
    targets = responses.selectExpr(
        "record_id AS refers_to_record", "page_id AS refers_to", "payload_bytes"
    )
    referenced_targets = materialize(
        targets.join(revisits.select("refers_to_record").distinct(), "refers_to_record")
    )
    resolved_revisits = skew_aware_join(
        revisits, referenced_targets, ["refers_to_record"], "left"
    )
    return responses.unionByName(resolved_revisits, allowMissingColumns=True)


def _plan_records(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Deduplicate payloads and return one row per record, each with a unique ``name``.

    A response has a ``payload``, and a revisit has its response's name in ``original``. Payloads are shuffled once,
    after map-side aggregation has removed the duplicates within each task.
    """
    pages = pages.select(
        F.col("page_id").cast("long"), F.make_valid_utf8("url"), encode_utf8("html")
    )
    pages = pages.toDF("page_id", "url", "payload").withColumn(
        "sha1", F.sha1("payload")
    )
    should_dedupe = (
        F.length("payload") >= min_revisit_bytes if min_revisit_bytes else F.lit(True)
    )
    unique_name = F.concat_ws(
        "/", "sha1", "page_id", F.monotonically_increasing_id()
    ).alias("name")

    latest = F.max(F.struct("page_id", "url", "payload")).alias("latest")
    responses = (
        pages.where(should_dedupe)
        .groupBy("sha1")
        .agg(latest)
        .selectExpr("latest.*", "sha1", "sha1 AS name")
    )
    captures = materialize(
        pages.where(should_dedupe).select("page_id", "url", "sha1", unique_name)
    )
    response_name = F.max(F.struct("page_id", "url", "name"))["name"].alias("response")
    duplicate_groups = (
        captures.groupBy("sha1")
        .agg(response_name, F.count("*").alias("n"))
        .where("n > 1")
    )
    revisits = join_group_stats(captures, duplicate_groups, ["sha1"], "n").where(
        "name != response"
    )
    revisits = revisits.selectExpr("page_id", "url", "sha1", "name", "sha1 AS original")
    small_pages = pages.where(~should_dedupe).select("*", unique_name)
    return responses.unionByName(small_pages).unionByName(
        revisits, allowMissingColumns=True
    )


def _iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    return chain.from_iterable(batch.to_pylist() for batch in batches)


def _write_bundles(
    batches: Iterator[pa.RecordBatch], folder: str, archiving: ArchiveConfig
) -> Iterator[pa.RecordBatch]:
    fs, path = filesystem.task_resolver()(folder)
    date = f"{archiving.captured_at.astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
    rows = _iter_rows(batches)

    def make_record_id(name: str | None) -> str | None:
        return name and uuid.uuid5(uuid.NAMESPACE_URL, f"{folder}#{name}").urn

    for first_row in rows:
        bundle = f"{uuid.uuid4().hex}.warc.zst"
        index_entries = []
        with fs.open_output_stream(f"{path}/{bundle}", compression=None) as sink:
            writer = SeekableWriter(sink, archiving.frame_bytes, archiving.level)
            for row in chain([first_row], rows):
                record_id = make_record_id(row["name"])
                frame, offset = writer.add(
                    _serialize_record(
                        row, record_id, make_record_id(row["original"]), date
                    )
                )
                if index_entries and offset == 0:
                    yield pa.record_batch(
                        list(zip(*index_entries)), schema=_INDEX_SCHEMA
                    )
                    index_entries = []
                index_entries.append((record_id, row["page_id"], bundle, frame, offset))
                if sink.tell() >= archiving.bundle_bytes:
                    break
            writer.finish()
        yield pa.record_batch(list(zip(*index_entries)), schema=_INDEX_SCHEMA)


def _read_bundles(
    batches: Iterator[pa.RecordBatch], folder: str
) -> Iterator[pa.RecordBatch]:
    fs, path = filesystem.task_resolver()(folder)
    for bundle, bundle_entries in groupby(_iter_rows(batches), itemgetter("bundle")):
        with fs.open_input_file(f"{path}/{bundle}") as source:
            reader = SeekableReader(source)
            for frame, frame_entries in groupby(bundle_entries, itemgetter("frame")):
                content = reader.frame(frame)
                records = [
                    _parse_record(content, entry["offset"]) for entry in frame_entries
                ]
                yield pa.RecordBatch.from_pylist(records, _RECORDS_SCHEMA)


def _serialize_record(
    row: dict, record_id: str, refers_to: str | None, date: str
) -> bytes:
    """Serialise a WARC record whose block is an HTTP response. For a revisit, the block has headers but no body."""
    block = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8"
        + _DOUBLE_CRLF
        + (row["payload"] or b"")
    )
    fields = {
        "WARC-Type": "revisit" if refers_to else "response",
        "WARC-Record-ID": f"<{record_id}>",
        "WARC-Date": date,
        "WARC-Target-URI": (
            _UNKNOWN_URL if row["url"] is None else quote(row["url"], _URI_SAFE_CHARS)
        ),
        "WARC-Payload-Digest": "sha1:"
        + base64.b32encode(bytes.fromhex(row["sha1"])).decode(),
        "WARC-Profile": refers_to and _REVISIT_PROFILE,
        "WARC-Refers-To": refers_to and f"<{refers_to}>",
        "Page-ID": row["page_id"],
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": len(block),
    }
    lines = [
        "WARC/1.1",
        *(f"{name}: {value}" for name, value in fields.items() if value is not None),
    ]
    return "\r\n".join(lines).encode() + _DOUBLE_CRLF + block + _DOUBLE_CRLF


def _parse_record(content: bytes, offset: int) -> dict:
    header_end = content.index(_DOUBLE_CRLF, offset)
    version, *lines = content[offset:header_end].decode().split("\r\n")
    if not version.startswith("WARC/"):
        raise ValueError(f"No record starts at offset {offset} of its frame")
    fields = dict(line.split(": ", 1) for line in lines)
    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    payload = None
    if fields["WARC-Type"] == "response":
        start = header_end + len(_DOUBLE_CRLF)
        payload = content[start : start + int(fields["Content-Length"])].partition(
            _DOUBLE_CRLF
        )[2]
        if base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest:
            raise ValueError(
                f"The payload of {fields['WARC-Record-ID']} does not match its digest"
            )
    return {
        "record_id": fields["WARC-Record-ID"].strip("<>"),
        "record_type": fields["WARC-Type"],
        "page_id": int(fields["Page-ID"]) if "Page-ID" in fields else None,
        "url": (
            None
            if fields["WARC-Target-URI"] == _UNKNOWN_URL
            else fields["WARC-Target-URI"]
        ),
        "refers_to_record": fields.get("WARC-Refers-To", "").strip("<>") or None,
        "payload_digest": digest,
        "payload": payload,
    }
