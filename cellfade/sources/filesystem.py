"""Path utilities for whichever file system the cluster uses."""

import re
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import cache
from typing import NamedTuple
from urllib.parse import quote, unquote

from pyarrow.fs import FileInfo, FileSelector, FileSystem
from pyspark.sql import SparkSession

_HADOOP_PATH = "org.apache.hadoop.fs.Path"
_URI = re.compile(
    r"(?P<scheme>[a-zA-Z][\w+.-]*):(?://(?P<authority>[^/]*))?(?P<path>.*)", re.DOTALL
)
_ENCODED_CHARACTERS = re.compile(r'[\s\x00-\x1f\x7f-\x9f"#%<>?\[\\\]^`{|}]')
_GLOB_CHARACTERS = re.compile(r"([\\*?\[\]{}])")


def _get_hadoop_fs_and_path(spark: SparkSession, location: str):
    path = getattr(spark._jvm, _HADOOP_PATH)(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def qualify(spark: SparkSession, location: str) -> str:
    """Return the fully qualified URI of a location as Spark resolves it, without percent-encoding."""
    fs, path = _get_hadoop_fs_and_path(spark, location)
    return fs.makeQualified(path).toString()


def require_exists(spark: SparkSession, location: str, description: str) -> str:
    """Return a location's fully qualified URI, or raise if it doesn't exist. ``description`` names it in the error."""
    fs, path = _get_hadoop_fs_and_path(spark, location)
    if not fs.exists(path):
        raise FileNotFoundError(f"The {description} does not exist: {location}")
    return fs.makeQualified(path).toString()


def is_folder(spark: SparkSession, location: str) -> bool:
    """Check whether an existing location is a folder."""
    fs, path = _get_hadoop_fs_and_path(spark, location)
    return fs.getFileStatus(path).isDirectory()


def children(spark: SparkSession, folder: str) -> list[str]:
    """Return the URIs of a small folder's entries, or an empty list if it doesn't exist."""
    fs, path = _get_hadoop_fs_and_path(spark, folder)
    return (
        [status.getPath().toString() for status in fs.listStatus(path)]
        if fs.exists(path)
        else []
    )


def to_uri(spark: SparkSession, location: str) -> str:
    """Return the fully qualified, percent-encoded URI of a location, as it appears in Spark's file source metadata."""
    fs, path = _get_hadoop_fs_and_path(spark, location)
    return _without_empty_authority(fs.makeQualified(path).toUri().toString())


def _without_empty_authority(uri: str) -> str:
    return uri.replace(":///", ":/", 1)


class FolderEntry(NamedTuple):
    """An entry in a folder listing. ``n_bytes`` is ``None`` for a subfolder."""

    uri: str
    n_bytes: int | None
    modified_ms: int


def list_entries(
    resolve: Callable[[str], tuple[FileSystem, str]], uri: str
) -> Iterator[FolderEntry]:
    """List the folder at a percent-encoded URI, or yield a single entry if it is a file. For use inside a task."""

    def build_entry(entry_uri: str, info: FileInfo) -> FolderEntry:
        return FolderEntry(
            entry_uri,
            info.size if info.is_file else None,
            (info.mtime_ns or 0) // 1_000_000,
        )

    fs, path = resolve(unquote(uri))
    if (path_info := fs.get_file_info(path)).is_file:
        yield build_entry(uri, path_info)
        return
    for info in fs.get_file_info(FileSelector(path)):
        # Skip the checksum files that Hadoop writes next to local files and omits from its own listings.
        if not (
            uri.startswith("file:")
            and info.base_name.startswith(".")
            and info.base_name.endswith(".crc")
        ):
            encoded_name = _ENCODED_CHARACTERS.sub(
                lambda match: quote(match[0]), info.base_name
            )
            yield build_entry(f"{uri.rstrip('/')}/{encoded_name}", info)


def escape_glob(location: str) -> str:
    """Escape glob characters in a literal location, since Spark's readers treat every path as a glob pattern."""
    return _GLOB_CHARACTERS.sub(r"\\\1", location)


def make_folder(spark: SparkSession, location: str) -> str:
    """Create a folder if it doesn't exist, and return its fully qualified URI."""
    fs, path = _get_hadoop_fs_and_path(spark, location)
    fs.mkdirs(path)
    return fs.makeQualified(path).toString()


def make_temp_folder(spark: SparkSession, parent: str) -> str:
    """Create a uniquely named subfolder that is deleted on application exit, and return its fully qualified URI."""
    folder = make_folder(spark, f"{parent}/cellfade-{uuid.uuid4().hex}")
    fs, path = _get_hadoop_fs_and_path(spark, folder)
    fs.deleteOnExit(path)
    return folder


@contextmanager
def temporary_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Create a uniquely named subfolder that is deleted when the context exits."""
    folder = make_folder(spark, f"{parent}/temporary-{uuid.uuid4().hex}")
    try:
        yield folder
    finally:
        fs, path = _get_hadoop_fs_and_path(spark, folder)
        fs.delete(path, True)


def task_resolver() -> Callable[[str], tuple[FileSystem, str]]:
    """Return a function that resolves a fully qualified URI to its Arrow file system and path.

    For use inside a task. Connections are cached, so each file system is opened only once.
    """
    connect = cache(FileSystem.from_uri)

    def resolve(uri: str) -> tuple[FileSystem, str]:
        scheme, authority, path = _URI.fullmatch(uri).groups("")
        fs, base_path = connect(f"{'s3' if scheme == 's3a' else scheme}://{authority}/")
        return fs, base_path.rstrip("/") + path

    return resolve
