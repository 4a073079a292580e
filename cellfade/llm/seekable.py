"""Reader and writer for the Zstandard seekable format: independent frames followed by a seek table.

The seek table is stored in a skippable frame, so any Zstandard decoder can read the file as a single stream.
"""

import io
import struct
from itertools import accumulate
from typing import BinaryIO

import zstandard

# Magic numbers and field layouts defined by the format specification.
_SKIPPABLE_MAGIC = 0x184D2A5E
_SEEKABLE_MAGIC = 0x8F92EAB1
_TABLE_HEADER_FORMAT = "<II"
_TABLE_ENTRY_FORMAT = "<II"
_TABLE_FOOTER_FORMAT = "<IBI"


class SeekableWriter:
    """Groups records into frames of about ``frame_bytes``. No record spans two frames."""

    def __init__(self, sink: BinaryIO, frame_bytes: int, level: int):
        self._sink = sink
        self._frame_bytes = frame_bytes
        self._compressor = zstandard.ZstdCompressor(level, write_checksum=True)
        self._pending = bytearray()
        self._entries: list[bytes] = []

    def add(self, record: bytes) -> tuple[int, int]:
        """Append a record and return its frame index and its offset within the uncompressed frame."""
        position = len(self._entries), len(self._pending)
        self._pending += record
        if len(self._pending) >= self._frame_bytes:
            self._end_frame()
        return position

    def finish(self) -> None:
        """Write the last frame and the seek table."""
        if self._pending:
            self._end_frame()
        seek_table = b"".join(self._entries) + struct.pack(
            _TABLE_FOOTER_FORMAT, len(self._entries), 0, _SEEKABLE_MAGIC
        )
        self._sink.write(
            struct.pack(_TABLE_HEADER_FORMAT, _SKIPPABLE_MAGIC, len(seek_table))
            + seek_table
        )

    def _end_frame(self) -> None:
        frame = self._compressor.compress(self._pending)
        self._sink.write(frame)
        self._entries.append(
            struct.pack(_TABLE_ENTRY_FORMAT, len(frame), len(self._pending))
        )
        self._pending.clear()


class SeekableReader:
    """Provides random access to a file's frames using its seek table."""

    def __init__(self, source: BinaryIO):
        self._source = source
        footer_bytes = struct.calcsize(_TABLE_FOOTER_FORMAT)
        entry_bytes = struct.calcsize(_TABLE_ENTRY_FORMAT)
        source.seek(-footer_bytes, io.SEEK_END)
        n_frames, descriptor, magic = struct.unpack(
            _TABLE_FOOTER_FORMAT, source.read(footer_bytes)
        )
        if (descriptor, magic) != (0, _SEEKABLE_MAGIC):
            raise ValueError("The file does not end in a plain seek table")
        source.seek(-footer_bytes - n_frames * entry_bytes, io.SEEK_END)
        entries = struct.iter_unpack(
            _TABLE_ENTRY_FORMAT, source.read(n_frames * entry_bytes)
        )
        self._edges = list(
            accumulate((compressed_size for compressed_size, _ in entries), initial=0)
        )

    def frame(self, index: int) -> bytes:
        """Read and decompress only the frame at ``index``."""
        self._source.seek(self._edges[index])
        return zstandard.decompress(
            self._source.read(self._edges[index + 1] - self._edges[index])
        )
