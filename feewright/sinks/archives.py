"""Write flat, deflate-compressed ZIP archives on the executors and publish each one atomically.

A large archive is split into volumes, each a standalone ZIP streamed by a single task. The first volume uses the
archive's name; the rest go in a sibling folder identified by the version ID (`edition`) in its ZIP comment.
Renaming the first volume into place switches readers to the new version. The old version's folder is hidden just
before the rename and the new one is unhidden just after, so two sets of statements are never visible at once.
"""

import itertools
import posixpath
import re
import uuid
import zipfile
from collections.abc import Iterable, Iterator
from functools import partial
from operator import itemgetter

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feewright.storage import filesystem
from feewright.storage.workspace import pin, checkpoint_with_metrics, scratch_folder
from feewright.tasks import (
    Batches,
    Record,
    concat_adjacent_bytes,
    repartition_jobs,
    map_records,
    iter_records,
)

# Each additional part of an oversized document gets its own volume.
_VOLUME = ["run_id", "volume", "part"]
_EDITION = re.compile(rb"[0-9a-f]{16}")


def write_archives(
    members_df: DataFrame, archives_df: DataFrame, folder: str
) -> DataFrame:
    """Eagerly write one archive per `run_id` and return its `run_id`, `location` and `volumes`.

    `members_df` contains the file chunks (`file_name`, `part`, `chunk_no`, `content`) with their `run_id`,
    `member_no` and `volume`. `volume` must be non-decreasing in `member_no` order. `archives_df` maps each
    `run_id` to an `archive_name` relative to `folder`.
    """
    folder, edition = (
        filesystem.qualify_path(members_df.sparkSession, folder),
        generate_version_id(),
    )
    sorted_df = members_df.repartition(*_VOLUME).sortWithinPartitions(
        *_VOLUME, "member_no", "chunk_no"
    )

    def publish(df: DataFrame) -> DataFrame:
        publish_partition = partial(_publish_volumes, folder, edition)
        return pin(
            map_records(
                repartition_jobs(df),
                publish_partition,
                "location string",
                ["run_id", "volumes"],
            )
        )

    with scratch_folder(folder) as staging:
        write_partition = partial(_pack_volumes, staging, edition)
        staged_df = map_records(
            sorted_df.select(*_VOLUME, "file_name", "content"),
            write_partition,
            "draft string",
            _VOLUME,
        )
        staged_df, metrics = checkpoint_with_metrics(
            staged_df, further_volumes=F.expr("count_if(volume > 0 OR part > 0)")
        )
        staged_df = staged_df.join(archives_df, "run_id")
        if not metrics["further_volumes"]:
            return publish(staged_df.selectExpr("*", "1 AS volume_no", "1L AS volumes"))
        archive_window = Window.partitionBy("run_id")
        volume_no = F.row_number().over(archive_window.orderBy("volume", "part"))
        volumes_df = staged_df.withColumns(
            {"volume_no": volume_no, "volumes": F.count("*").over(archive_window)}
        )
        publish(volumes_df.filter("volume_no > 1"))
        return publish(volumes_df.filter("volume_no = 1"))


def write_single_volume_archives(
    members_df: DataFrame, locations: dict[int, str], edition: str
) -> None:
    """Write the members of each `run_id` to one ZIP file of any size and publish it as soon as it is complete.

    Members are rendered in parallel; the single task that writes an archive only copies their bytes.
    """

    def write_partition(batches: Batches) -> Iterator[Record]:
        chunks = concat_adjacent_bytes(batches, ["run_id", "file_name"], ["content"])
        for run_id, run_chunks in itertools.groupby(chunks, itemgetter("run_id")):
            filesystem.publish(
                _write_staging_file(staging, edition, run_chunks), locations[run_id]
            )
            yield {"run_id": run_id}

    partition_id = (
        F.array_position(F.lit(list(locations)), F.col("run_id")).cast("int") - 1
    )
    sorted_df = members_df.repartitionById(
        len(locations), partition_id
    ).sortWithinPartitions("member_no", "part", "chunk_no")
    with scratch_folder(posixpath.dirname(min(locations.values()))) as staging:
        pin(
            map_records(
                sorted_df.select("run_id", "file_name", "content"),
                write_partition,
                "run_id long",
            )
        )


def generate_version_id() -> str:
    return uuid.uuid4().hex[:16]


def read_archive_version(archive: str) -> str | None:
    """Return the archive's version ID, or None if it is missing, incomplete or not written by this module."""
    if not filesystem.is_file(archive):
        return None
    with filesystem.open_file(archive) as source:
        # A ZIP ends with the 22-byte end of central directory record, followed by the comment.
        trailer = source.read_at(38, max(source.size() - 38, 0))
    return (
        trailer[22:].decode()
        if trailer.startswith(b"PK\x05\x06") and _EDITION.fullmatch(trailer[22:])
        else None
    )


def get_volume_folder(archive: str, edition: str, hidden: bool = False) -> str:
    """Return the folder for a version's additional volumes. The `hidden` path is used while it is not current."""
    folder, stem = posixpath.split(posixpath.splitext(archive)[0])
    return f"{folder}/{'.' if hidden else ''}{stem}.{edition}"


def _pack_volumes(staging: str, edition: str, batches: Batches) -> Iterator[Record]:
    chunks = concat_adjacent_bytes(batches, [*_VOLUME, "file_name"], ["content"])
    for key, volume_chunks in itertools.groupby(chunks, itemgetter(*_VOLUME)):
        yield {
            **dict(zip(_VOLUME, key, strict=True)),
            "draft": _write_staging_file(staging, edition, volume_chunks),
        }


def _write_staging_file(staging: str, edition: str, chunks: Iterable[Record]) -> str:
    """Write a ZIP and return its staging path, unique per attempt so a task retry cannot corrupt a published file."""
    staging_path = f"{staging}/{uuid.uuid4().hex}.tmp"
    with filesystem.create_file(staging_path) as target, zipfile.ZipFile(
        target, "w", zipfile.ZIP_DEFLATED
    ) as volume:
        volume.comment = edition.encode()
        for name, file_chunks in itertools.groupby(chunks, itemgetter("file_name")):
            # Workbooks are already compressed, so they only need deflate framing. Notices are unbounded and need ZIP64.
            is_workbook = name.endswith(".xlsx")
            volume.compresslevel = 0 if is_workbook else 1
            with volume.open(name, "w", force_zip64=not is_workbook) as member:
                for chunk in file_chunks:
                    member.write(chunk["content"])
    return staging_path


def _publish_volumes(folder: str, edition: str, batches: Batches) -> Iterator[Record]:
    for volume in iter_records(batches):
        archive = f"{folder}/{volume['archive_name']}"
        hidden_folder = get_volume_folder(archive, edition, hidden=True)
        if volume["volume_no"] > 1:
            stem = posixpath.splitext(posixpath.basename(archive))[0]
            filesystem.publish(
                volume["draft"], f"{hidden_folder}/{stem}.{volume['volume_no']:08d}.zip"
            )
        else:
            if (previous_edition := read_archive_version(archive)) not in (
                None,
                edition,
            ):
                filesystem.rename_folder(
                    get_volume_folder(archive, previous_edition),
                    get_volume_folder(archive, previous_edition, True),
                )
            filesystem.publish(volume["draft"], archive)
            filesystem.rename_folder(hidden_folder, get_volume_folder(archive, edition))
        yield {**volume, "location": archive}
