"""Write (`file_name`, `chunk_no`, `content`) rows to files on the executors."""

import hashlib
import itertools
import posixpath
from collections.abc import Iterator, Sequence
from operator import itemgetter

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feewright.storage import filesystem
from feewright.storage.table import Table
from feewright.storage.workspace import checkpoint_with_metrics
from feewright.tasks import Batches, Record, concat_adjacent_bytes, map_records

# Lookup table in the output folder that maps `file_name` to `location` for files whose names were shortened.
LONG_NAMES_FOLDER = "_long_names"

# Maximum file name length on common file systems.
_MAX_NAME_BYTES = 255


def repartition_by_file(chunks_df: DataFrame) -> DataFrame:
    """Colocate each file's chunks in one partition, sorted by `chunk_no`."""
    return chunks_df.repartition("file_name").sortWithinPartitions(
        "file_name", "chunk_no"
    )


def write_files(
    chunks_df: DataFrame, folder: str, keep: Sequence[str] = ()
) -> DataFrame:
    """Eagerly write the files and return a manifest with `file_name`, `location` and the `keep` columns.

    Each file's chunks must be contiguous and sorted; see `repartition_by_file`. Files are written atomically,
    and a task retry or rerun overwrites them.
    """
    folder = filesystem.qualify_path(chunks_df.sparkSession, folder)

    def write_partition(batches: Batches) -> Iterator[Record]:
        for name, file_chunks in itertools.groupby(
            concat_adjacent_bytes(batches, ["file_name"], ["content"]),
            itemgetter("file_name"),
        ):
            first_chunk = next(file_chunks)
            location = f"{folder}/{_shorten_file_name(name)}"
            filesystem.write_file(
                location,
                itertools.chain(
                    [first_chunk.pop("content")],
                    map(itemgetter("content"), file_chunks),
                ),
            )
            yield {**first_chunk, "location": location}

    keep = ["file_name", *keep]
    written_df = map_records(
        chunks_df.select(*keep, "content"), write_partition, "location string", keep
    )
    is_shortened = ~F.endswith("location", "file_name")
    files_df, metrics = checkpoint_with_metrics(
        written_df, shortened=F.count_if(is_shortened)
    )
    if metrics["shortened"]:
        long_names_table = Table(
            chunks_df.sparkSession, f"{folder}/{LONG_NAMES_FOLDER}", key=["file_name"]
        )
        long_names_table.write(
            files_df.filter(is_shortened).select("file_name", "location")
        )
    return files_df


def _shorten_file_name(file_name: str) -> str:
    """Truncate the name if it exceeds the file system limit, adding a hash suffix to keep it unique."""
    if len(posixpath.basename(file_name).encode()) <= _MAX_NAME_BYTES:
        return file_name
    suffix = f"~{hashlib.sha256(file_name.encode()).hexdigest()}{posixpath.splitext(file_name)[1]}"
    return (
        file_name.encode()[: _MAX_NAME_BYTES - len(suffix)].decode(errors="ignore")
        + suffix
    )
