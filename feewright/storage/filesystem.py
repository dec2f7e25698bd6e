"""File operations on the file system Spark uses: local, HDFS, S3 or GCS.

A *location* is a scheme-qualified path in Hadoop format (not percent-encoded), so the same string
works both for Spark's readers and for tasks that open files directly.
"""

import functools
import os
import posixpath
import re
import uuid
from collections.abc import Iterable

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import SparkSession

_LOCATION = re.compile(
    r"(?P<scheme>[a-z][a-z0-9+.-]+):(?://(?P<host>[^/]*)|(?=/))(?P<path>.*)", re.S
)
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}
_OBJECT_STORES = ("s3", "gcs")


def qualify_path(spark: SparkSession, path: str | os.PathLike) -> str:
    """Return `path` fully qualified, using the cluster's default file system if it has no scheme."""
    path = os.fspath(path).rstrip("/")
    if _LOCATION.fullmatch(path):
        return path
    default_fs = _default_file_system(spark)
    if default_fs.startswith("file:"):
        return f"file:{os.path.abspath(path)}"
    if not path.startswith("/"):
        raise ValueError(f"give an absolute path or a URI, not {path!r}")
    return default_fs.rstrip("/") + path


def resolve(location: str) -> tuple[fs.FileSystem, str]:
    """Resolve `location` to an Arrow file system and a path within it."""
    parts = _LOCATION.fullmatch(location)
    if parts is None:
        raise ValueError(f"{location!r} has no scheme; pass it through locate() first")
    arrow_fs, root = _connect(parts["scheme"], parts["host"] or "")
    return arrow_fs, root.rstrip("/") + parts["path"]


def open_file(location: str) -> pa.NativeFile:
    """Open a file for random-access reads."""
    arrow_fs, path = resolve(location)
    return arrow_fs.open_input_file(path)


def read_file(location: str) -> bytes:
    with open_file(location) as source:
        return source.read()


def create_file(location: str) -> pa.NativeFile:
    """Open a file for writing, creating its parent folder if needed."""
    arrow_fs, path = resolve(location)
    open_stream = functools.partial(
        arrow_fs.open_output_stream, path, compression=None, buffer_size=1 << 16
    )
    try:
        return open_stream()
    except FileNotFoundError:
        arrow_fs.create_dir(posixpath.dirname(path))
        return open_stream()


def write_file(location: str, chunks: Iterable[bytes]) -> None:
    """Write a file atomically by writing to a hidden temporary file and renaming it."""
    temp_location = f"{posixpath.dirname(location)}/.{uuid.uuid4().hex}.tmp"
    with create_file(temp_location) as target:
        for chunk in chunks:
            target.write(chunk)
    arrow_fs, path = resolve(temp_location)
    arrow_fs.move(path, resolve(location)[1])


def publish(draft: str, location: str) -> None:
    """Move the staged file `draft` to `location`. Idempotent, so task retries are safe."""
    arrow_fs, path = resolve(location)
    arrow_fs.create_dir(posixpath.dirname(path))
    try:
        arrow_fs.move(resolve(draft)[1], path)
    except OSError:
        if exists(draft) or not exists(location):
            raise


def rename_folder(folder: str, location: str) -> None:
    """Rename a folder of files if it exists. Idempotent."""
    arrow_fs, path = resolve(folder)
    if arrow_fs.type_name in _OBJECT_STORES:
        for entry in list_folder(folder):
            publish(f"{folder}/{entry.base_name}", f"{location}/{entry.base_name}")
    elif exists(folder):
        arrow_fs.move(path, resolve(location)[1])


def get_file_size(location: str) -> int:
    """Return the file size in bytes, or 0 if the file does not exist."""
    arrow_fs, path = resolve(location)
    return arrow_fs.get_file_info(path).size or 0


def exists(location: str) -> bool:
    arrow_fs, path = resolve(location)
    return arrow_fs.get_file_info(path).type != fs.FileType.NotFound


def is_file(location: str) -> bool:
    arrow_fs, path = resolve(location)
    return arrow_fs.get_file_info(path).is_file


def list_folder(location: str) -> list[fs.FileInfo]:
    """Return a folder's direct entries sorted by name, or an empty list if the folder does not exist."""
    arrow_fs, path = resolve(location)
    entries = arrow_fs.get_file_info(fs.FileSelector(path, allow_not_found=True))
    return sorted(entries, key=lambda entry: entry.base_name)


@functools.lru_cache(maxsize=8)
def _default_file_system(spark: SparkSession) -> str:
    return spark.sql("SET fs.defaultFS").first().value


@functools.cache
def _connect(scheme: str, host: str) -> tuple[fs.FileSystem, str]:
    if scheme == "file":
        return fs.LocalFileSystem(), ""
    return fs.FileSystem.from_uri(f"{_ARROW_SCHEMES.get(scheme, scheme)}://{host}/")
