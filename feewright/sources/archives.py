"""Read published payment archives for reconciliation against the ledger.

`archives_df` has the columns `run_id` and `location`, as returned by a payment run.
"""

import posixpath
import re
import zipfile
import zlib
from collections.abc import Iterator
from decimal import Decimal
from functools import partial
from typing import IO

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feewright.conventions import (
    NOTICE_CLOSING,
    NOTICE_FILE,
    NOTICE_LINE,
    NOTICE_OPENING,
)
from feewright.functions.text import strip_part_suffix, parse_statement_payee
from feewright.operators.ordering import build_skew_splitter
from feewright.sinks.archives import read_archive_version, get_volume_folder
from feewright.sources.statements import (
    STATS_SCHEMA,
    part_stats_aggs,
    read_workbook_stats,
)
from feewright.storage import filesystem
from feewright.storage.workspace import checkpoint_with_metrics
from feewright.tasks import (
    Batches,
    Record,
    iter_blocks,
    buffered,
    repartition_jobs,
    map_records,
    iter_records,
)

# Volumes are read in parallel splits: one per _SMALL_SHARE bytes up to _FEW_SHARES splits, or one per
# _LARGE_SHARE bytes if that gives more.
_SMALL_SHARE = 2 << 20
_FEW_SHARES = 8
_LARGE_SHARE = 128 << 20
_SPLIT_SCHEMA = "volume_no long, location string, share int, shares int"
_FILE_SCHEMA = f"place long, location string, file_name string, offset long, fault string, noticed string, {STATS_SCHEMA}"
_BEFORE_NAME, _BEFORE_AMOUNT, _ = NOTICE_LINE.encode().split(b"%s")
_NOTICE_AMOUNT_PATTERN = re.compile(
    re.escape(_BEFORE_AMOUNT) + rb"(-?\d{1,26}\.\d\d)\n\Z"
)
_CORRUPTION_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    EOFError,
    KeyError,
    ValueError,
    ArithmeticError,
    NotImplementedError,
)


class ArchiveError(ValueError):
    """Raised when a published archive has a missing volume or unreadable content."""


def read_members(archives_df: DataFrame) -> DataFrame:
    """Return one row per archived document, with a 1-based `member_no`.

    Statements have a `payee` and the `statements.STATS_SCHEMA` columns. Notices only have `amount_due`, the sum
    of their listed amounts. A multipart document counts as one member.
    """
    by_document = inspect_files(archives_df).groupBy(
        "run_id", strip_part_suffix(F.col("file_name")).alias("file_name")
    )
    fault_agg = F.expr("min(fault || ' in ' || location) AS fault")
    documents_df = by_document.agg(
        F.min("place").alias("place"), fault_agg, *part_stats_aggs()
    )
    documents_df, metrics = checkpoint_with_metrics(
        documents_df, size=F.count("*"), fault=F.min("fault")
    )
    if metrics["fault"]:
        raise ArchiveError(metrics["fault"])
    numbered_df = build_skew_splitter(
        documents_df, ["run_id"], ["place"], size=metrics["size"]
    ).number(documents_df, "member_no")
    payee = F.when(
        F.col("file_name") != NOTICE_FILE, parse_statement_payee(F.col("file_name"))
    ).alias("payee")
    stats_columns = ["first_row_id", "detail_rows", "line_count", "amount_due"]
    return numbered_df.select("run_id", "member_no", "file_name", payee, *stats_columns)


def inspect_files(archives_df: DataFrame, notice_lines: bool = False) -> DataFrame:
    """Return each archived file's volume `location`, `offset` in that volume and `statements.STATS_SCHEMA` columns.

    If `notice_lines` is set, each notice also produces one row per payee (`noticed`) with the listed `amount_due`.
    Missing or corrupt data does not raise. It produces a row whose `fault` is missing_volume, unreadable_volume,
    unreadable_statement or unreadable_notice.
    """
    splits_df = map_records(
        archives_df.select("run_id", "location"),
        _list_splits,
        _SPLIT_SCHEMA,
        keep=["run_id"],
    )
    return map_records(
        repartition_jobs(splits_df),
        partial(_inspect_splits, notice_lines),
        _FILE_SCHEMA,
        keep=["run_id"],
    )


def list_archive_volumes(archive: str) -> list[tuple[str, int]]:
    """Return the location and size of each of the archive's volumes, in order.

    Missing volumes have size 0. Missing trailing volumes can only be detected by the absence of a notice.
    """
    volumes = [(archive, filesystem.get_file_size(archive))]
    if edition := read_archive_version(archive):
        folder = get_volume_folder(
            archive,
            edition,
            hidden=not filesystem.exists(get_volume_folder(archive, edition)),
        )
        stem = posixpath.splitext(posixpath.basename(archive))[0]
        matches = (
            (re.fullmatch(r".*\.(\d{8})\.zip", file.base_name), file)
            for file in filesystem.list_folder(folder)
        )
        sizes = {int(match[1]): file.size for match, file in matches if match}
        volumes += [
            (f"{folder}/{stem}.{n:08d}.zip", sizes.get(n, 0))
            for n in range(2, max(sizes, default=1) + 1)
        ]
    return volumes


def _list_splits(batches: Batches) -> Iterator[Record]:
    for archive in iter_records(batches):
        for volume_no, (location, size) in enumerate(
            list_archive_volumes(archive["location"])
        ):
            num_splits = max(
                min(size // _SMALL_SHARE + 1, _FEW_SHARES), size // _LARGE_SHARE
            )
            for split_index in range(num_splits):
                yield {
                    **archive,
                    "volume_no": volume_no,
                    "location": location,
                    "share": split_index,
                    "shares": num_splits,
                }


def _inspect_splits(notice_lines: bool, batches: Batches) -> Iterator[Record]:
    for split in iter_records(batches):
        try:
            with filesystem.open_file(split["location"]) as source, zipfile.ZipFile(
                source
            ) as volume:
                members = volume.infolist()
                start, stop = (
                    len(members) * index // split["shares"]
                    for index in (split["share"], split["share"] + 1)
                )
                for sort_key, member in enumerate(
                    members[start:stop], split["volume_no"] << 32 | start
                ):
                    file = {
                        **split,
                        "place": sort_key,
                        "file_name": member.filename,
                        "offset": member.header_offset,
                    }
                    yield from (
                        file | stats
                        for stats in _inspect_member(volume, member, notice_lines)
                    )
        except FileNotFoundError:
            yield {**split, "fault": "missing_volume"}
        except _CORRUPTION_ERRORS:
            yield {**split, "fault": "unreadable_volume"}


def _inspect_member(
    volume: zipfile.ZipFile, member: zipfile.ZipInfo, notice_lines: bool
) -> Iterator[Record]:
    is_notice = member.filename == NOTICE_FILE
    try:
        if not is_notice:
            with volume.open(member) as source, buffered(
                iter_blocks(source)
            ) as content:
                yield read_workbook_stats(content)
            return
        total = Decimal("0.00")
        with volume.open(member) as notice:
            for payee, amount in _parse_notice_amounts(notice):
                total += amount
                if notice_lines:
                    yield {"noticed": payee, "amount_due": amount}
        yield {"amount_due": total}
    except _CORRUPTION_ERRORS:
        yield {"fault": "unreadable_notice" if is_notice else "unreadable_statement"}


def _parse_notice_amounts(notice: IO[bytes]) -> Iterator[tuple[str, Decimal]]:
    """Yield (payee, amount) pairs from a notice. Payee names that contain newlines span multiple lines."""
    for _ in NOTICE_OPENING:
        notice.readline()
    buffer = b""
    for line in notice:
        if match := _NOTICE_AMOUNT_PATTERN.search(line):
            yield (buffer + line[: match.start()]).removeprefix(
                _BEFORE_NAME
            ).decode(), Decimal(match[1].decode())
        buffer = b"" if match else buffer + line
    if buffer.decode() != "\n".join(NOTICE_CLOSING):
        raise ValueError("the notice breaks off")
