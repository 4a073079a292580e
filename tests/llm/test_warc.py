"""Test WARC archive round trips and file format compatibility with other tools."""

import base64
import hashlib
import io
import shutil

import pytest
import zstandard

from cellfade.llm import queries
from cellfade.llm.seekable import SeekableReader, SeekableWriter
from cellfade.llm.warc import (
    ArchiveConfig,
    list_captures,
    read_archive,
    read_index,
    write_archive,
)
from tests.helpers import assert_same_rows, table
from tests.llm.helpers import prose, with_clashing_columns

COLUMNS = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"]


def pages(spark, rows):
    return with_clashing_columns(
        table(spark, "page_id long, url string, html string", rows)
    )


def expected_captures(rows, min_revisit_bytes: int = 0) -> list[tuple]:
    page_id_by_payload, expected = {}, []
    for page_id, _, html in sorted(
        rows, key=lambda row: (row[0] is None, -(row[0] or 0))
    ):
        payload = (html or "").encode()
        is_revisit = payload in page_id_by_payload and len(payload) >= min_revisit_bytes
        type_fields = (
            ("revisit", page_id_by_payload[payload])
            if is_revisit
            else ("response", None)
        )
        page_id_by_payload.setdefault(payload, page_id)
        expected.append(
            (
                page_id,
                len(payload),
                base64.b32encode(hashlib.sha1(payload).digest()).decode(),
                *type_fields,
            )
        )
    return expected


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("archive")
    rows = [(n, f"https://example.org/{n}", prose(100, n)) for n in range(200)]
    write_archive(
        pages(spark, rows),
        str(folder),
        ArchiveConfig(frame_bytes=4000, bundle_bytes=20_000),
    )
    return folder, rows


@pytest.mark.parametrize("min_revisit_bytes", [0, 4])
def test_edge_case_pages_round_trip(spark, tight_limits, tmp_path, min_revisit_bytes):
    warc_like_html = "é\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n"
    rows = [
        (1, None, None),
        (2, "", ""),
        (3, "a b\r\nWARC-Type: x", warc_like_html),
        (None, "n", warc_like_html),
    ]
    rows += [
        (4, "u", "twin"),
        (4, "u", "twin"),
        (4, "v", "other"),
        (None, "n", "x"),
        (0, "long", prose(400_000, 1)),
    ]
    rows += [(n, f"u{n}", "common") for n in range(10, 90)]
    write_archive(
        pages(spark, rows),
        str(tmp_path),
        ArchiveConfig(min_revisit_bytes=min_revisit_bytes),
    )
    records_df = read_archive(spark, str(tmp_path))

    assert_same_rows(
        list_captures(records_df).select(COLUMNS),
        expected_captures(rows, min_revisit_bytes),
    )
    records = records_df.collect()
    assert len({record.record_id for record in records}) == len(rows)
    assert {record.payload for record in records} == {
        None,
        *((row[2] or "").encode() for row in rows),
    }
    assert {record.url for record in records if record.page_id in (1, 2, 3)} == {
        None,
        "",
        "a%20b%0D%0AWARC-Type:%20x",
    }


def test_captures_match_reference_on_sample_pages(spark, sample_tables):
    rows = spark.read.parquet(f"{sample_tables.folder}/pages.parquet").collect()
    assert_same_rows(
        sample_tables.run(queries.archived_pages).select(COLUMNS),
        expected_captures(rows),
    )


def test_standard_zstd_decoder_reads_bundles_as_plain_warc(archive):
    folder, rows = archive
    bundles = [bundle.read_bytes() for bundle in folder.glob("bundles/*.warc.zst")]
    warcs = [
        zstandard.ZstdDecompressor().stream_reader(data, read_across_frames=True).read()
        for data in bundles
    ]
    assert len(bundles) > 2 and all(
        warc.startswith(b"WARC/1.1\r\n") and warc.endswith(b"\r\n\r\n")
        for warc in warcs
    )
    assert sum(warc.count(b"WARC-Type: response\r\n") for warc in warcs) == len(rows)


def test_record_lookup_reads_only_its_frame_and_ignores_orphaned_bundles(
    spark, archive, tmp_path
):
    folder = shutil.copytree(archive[0], tmp_path / "copy")
    target = read_index(spark, str(folder)).filter("frame = 2 AND offset > 0").first()
    # Corrupt the bundle's first frame, and add an orphaned file to simulate a failed task.
    with open(folder / "bundles" / target.bundle, "r+b") as bundle:
        bundle.write(bytes(100))
    (folder / "bundles" / "stray.warc.zst").write_bytes(b"cut short")

    (record,) = read_archive(
        spark, str(folder), table(spark, "record_id string", [(target.record_id,)])
    ).collect()
    assert (record.page_id, record.url, record.payload.decode()) == archive[1][
        target.page_id
    ]
    with pytest.raises(Exception, match="ZstdError"):
        read_archive(spark, str(folder)).collect()


def test_seek_table_locates_every_frame():
    file = io.BytesIO()
    writer = SeekableWriter(file, frame_bytes=5, level=1)
    assert [writer.add(record) for record in (b"abc", b"de", b"a long one", b"f")] == [
        (0, 0),
        (0, 3),
        (1, 0),
        (2, 0),
    ]
    writer.finish()
    assert file.getvalue().endswith(bytes.fromhex("03000000 00 b1ea928f"))
    assert [SeekableReader(file).frame(index) for index in (2, 0, 1)] == [
        b"f",
        b"abcde",
        b"a long one",
    ]


def test_empty_input_produces_empty_archive(spark, tmp_path):
    write_archive(pages(spark, []), str(tmp_path))
    assert list_captures(read_archive(spark, str(tmp_path))).isEmpty()
