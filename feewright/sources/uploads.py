"""Discover, validate and parse uploaded workbooks, processing multiple files per task.

An *uploads* DataFrame has `workbook_id`, `path`, and either the file's `content` or its `location` and
`size_bytes`. For a given path, a higher `workbook_id` is a newer version of the file.
"""

import posixpath
from collections import deque
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from itertools import batched, islice

from pyarrow.fs import FileInfo, FileSelector, FileType
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feewright.conventions import PAYEE_HEADERS, PAYEE_SHEET, VISIT_HEADERS, VISIT_SHEET
from feewright.functions.dates import parse_serial_date
from feewright.functions.money import parse_cell_number
from feewright.operators.ordering import build_skew_splitter
from feewright.schema import FEE
from feewright.session import heavy_task_count
from feewright.sinks.files import write_files
from feewright.sources.xlsx import SheetRow, Workbook
from feewright.storage import filesystem
from feewright.storage.table import Table
from feewright.storage.workspace import compute_metrics, pin, materialize_to_parquet
from feewright.tasks import (
    Batches,
    Record,
    collector_paused,
    repartition_jobs,
    map_records,
    iter_records,
)

OK = "ok"
# Table inside an upload folder that maps each file to its id and original path.
FOLDER_INDEX = "_uploads"
# Table that persists the ids assigned to the files in a folder without a FOLDER_INDEX.
ID_INDEX = "_upload_ids"

_REQUIRED = {VISIT_SHEET: VISIT_HEADERS, PAYEE_SHEET: PAYEE_HEADERS}
_FILE_COLUMNS = ("workbook_id", "path", "status", "first_missing", "size_bytes")
_PARSED = """
    workbook_id long, path string, status string, first_missing string, size_bytes long, is_1904 boolean,
    content array<struct<sheet_row: long, numbers: int, cells: array<string>>>"""
_ROWS_PER_RECORD = 2_000
_FILES_PER_FOLDER = 10_000
_BYTES_PER_TASK = 32 << 20
_TYPICAL_ROWS = 100
_HELD_ROWS = 100_000
_LISTED = "path string, size_bytes long, modified long, is_folder boolean"
_FILE_VERSION = ["path", "size_bytes", "modified"]


@dataclass(frozen=True)
class ParsedUploads:
    """Per-file validation results (see `validate`) and the rows of one sheet from the files with status `OK`."""

    files: DataFrame
    rows: DataFrame

    @property
    def accepted(self) -> DataFrame:
        return self.files.filter(F.col("status") == OK)

    @property
    def current_rows(self) -> DataFrame:
        """The rows from the latest accepted version of each path."""
        return self.rows.join(
            get_current_versions(self.files), "workbook_id", "left_semi"
        )


def read_folder(
    spark: SparkSession, folder: str, index: str | None = None
) -> DataFrame:
    """List the uploads under `folder` recursively. `folder` may also point to a single file.

    Ids are never reassigned. New and modified files get the next available ids in path order, persisted in the table
    at `index` (default: ID_INDEX inside the folder). A folder written by `export_folder` keeps its existing ids.
    """
    location = filesystem.qualify_path(spark, folder)
    if not filesystem.exists(location):
        raise FileNotFoundError(f"there is no upload folder {location}")
    folder, name = (
        posixpath.split(location) if filesystem.is_file(location) else (location, "")
    )
    export_index = Table(spark, f"{folder}/{FOLDER_INDEX}")
    if not name and export_index.exists():
        files = export_index.read()
    else:
        id_table = Table(spark, index or f"{folder}/{ID_INDEX}")
        files = _with_ids(
            _list_files_recursive(spark, folder, name), id_table
        ).withColumn("file_name", F.col("path"))
    location_col = F.concat(F.lit(f"{folder}/"), "file_name").alias("location")
    return files.select("workbook_id", "path", "size_bytes", location_col)


def export_folder(uploads: DataFrame, folder: str) -> str:
    """Write uploads to `folder` as files named by id, along with an index table, and return the folder path."""
    file_name = F.expr(
        f"concat(workbook_id DIV {_FILES_PER_FOLDER}, '/', workbook_id, '.upload')"
    )
    files = uploads.withColumns(
        {"file_name": file_name, "size_bytes": F.length("content").cast("long")}
    )
    written = write_files(files, folder, keep=["workbook_id", "path", "size_bytes"])
    Table(uploads.sparkSession, f"{folder}/{FOLDER_INDEX}", key=["workbook_id"]).write(
        written.drop("location")
    )
    return folder


def validate(uploads: DataFrame) -> DataFrame:
    """Return one row per upload with its validation `status`, `first_missing` sheet or header, and `size_bytes`.

    The status is skipped (a lock file, or not named *.xlsx), unreadable, missing_sheet, missing_column or ok.
    """
    return _parse(_repartition_uploads(uploads), None).select(*_FILE_COLUMNS)


def get_current_versions(files: DataFrame) -> DataFrame:
    """Return the latest accepted `workbook_id` and the accepted version count for each path in validated `files`."""
    accepted = files.filter(F.col("status") == OK)
    return accepted.groupBy("path").agg(
        F.max("workbook_id").alias("workbook_id"), F.count("*").alias("versions")
    )


def read_visits(uploads: DataFrame, null_values: Sequence[str] = ()) -> ParsedUploads:
    """Read the visit sheets. Date cells become ISO strings, and non-numeric fees are preserved in `unread_fee`.

    Only blank cells and strings listed in `null_values` are read as null.
    """
    return _read_sheet(
        _parse(_repartition_uploads(uploads), VISIT_SHEET), _visit_columns(null_values)
    )


def read_current_visits(
    uploads: DataFrame, null_values: Sequence[str] = (), where: Column | None = None
) -> ParsedUploads:
    """Like `read_visits`, but return only rows from the latest valid version of each path, filtered by `where`.

    Each task processes a path's versions newest first, so superseded versions are only validated.
    """
    splitter = build_skew_splitter(
        uploads, ["path"], ["workbook_id"], weight=F.lit(_TYPICAL_ROWS)
    )
    partitioned = splitter.cut(_select_file_columns(uploads)).repartition(
        _task_count(uploads), *splitter.keys
    )
    files = _parse(
        partitioned.sortWithinPartitions("path", F.desc("workbook_id")),
        VISIT_SHEET,
        only_first=True,
    )
    parsed = _read_sheet(files, _visit_columns(null_values), where)
    # A skewed path is split across tasks that each read their own latest version, so keep only the latest overall.
    return (
        ParsedUploads(parsed.files, parsed.current_rows)
        if splitter.has_hot_groups
        else parsed
    )


def read_payees(uploads: DataFrame, null_values: Sequence[str] = ()) -> ParsedUploads:
    """Read names and tax identities from the registry sheets, as strings to preserve leading zeros."""
    return _read_sheet(
        _parse(_repartition_uploads(uploads), PAYEE_SHEET),
        _cells(PAYEE_SHEET, null_values),
    )


def _visit_columns(null_values: Sequence[str]) -> dict[str, Column]:
    cells = _cells(VISIT_SHEET, null_values)
    date_text = cells["date_text"]
    fee_text = cells["fee"]
    parsed_date = F.when(
        _is_number("date_text"), parse_serial_date(date_text, F.col("is_1904"))
    )
    fee = F.when(_is_number("fee"), parse_cell_number(fee_text, FEE))
    typed_columns = {
        "date_text": F.coalesce(parsed_date.cast("string"), date_text),
        "fee": fee,
    }
    return cells | typed_columns | {"unread_fee": F.when(fee.isNull(), fee_text)}


def _cells(sheet: str, null_values: Sequence[str]) -> dict[str, Column]:
    cells = {
        name: F.expr(f"cells[{index}]")
        for index, name in enumerate(_REQUIRED[sheet].values())
    }
    return (
        {name: F.when(~cell.isin(*null_values), cell) for name, cell in cells.items()}
        if null_values
        else cells
    )


def _is_number(name: str) -> Column:
    return F.expr(f"bit_get(numbers, {list(VISIT_HEADERS.values()).index(name)}) = 1")


def _read_sheet(
    files: DataFrame, columns: dict[str, Column], where: Column | None = None
) -> ParsedUploads:
    """Parse each file once and materialize the result, so later filters and projections push down to Parquet."""
    exploded = files.select(*_FILE_COLUMNS, "is_1904", F.inline_outer("content"))
    typed_rows = exploded.withColumns({"row_no": F.col("sheet_row") - 2, **columns})
    if where is not None:
        typed_rows = typed_rows.filter(F.isnotnull("status") | where)
    parsed = materialize_to_parquet(
        typed_rows.select(*_FILE_COLUMNS, "row_no", *columns)
    )
    return ParsedUploads(
        files=parsed.filter("status IS NOT NULL").select(*_FILE_COLUMNS),
        rows=parsed.filter("row_no IS NOT NULL").select(
            "workbook_id", "row_no", *columns
        ),
    )


def _select_file_columns(uploads: DataFrame) -> DataFrame:
    return uploads.select(
        "workbook_id", "path", "content" if "content" in uploads.columns else "location"
    )


def _repartition_uploads(uploads: DataFrame) -> DataFrame:
    """Repartition files evenly regardless of their storage layout, since parsing costs far more than the shuffle."""
    return _select_file_columns(uploads).repartition(_task_count(uploads))


def _task_count(uploads: DataFrame) -> int:
    size = F.length("content") if "content" in uploads.columns else F.col("size_bytes")
    total_bytes = (
        compute_metrics(uploads.select(size.alias("size")), bytes=F.sum("size"))[
            "bytes"
        ]
        or 0
    )
    return max(heavy_task_count(uploads.sparkSession), total_bytes // _BYTES_PER_TASK)


def _parse(files: DataFrame, sheet: str | None, only_first: bool = False) -> DataFrame:
    """Parse `files`. With `only_first`, only the first valid file in each run of the same path yields rows."""
    return map_records(
        _select_file_columns(files), partial(_parse_files, sheet, only_first), _PARSED
    )


def _parse_files(
    sheet: str | None, only_first: bool, batches: Batches
) -> Iterator[Record]:
    last_valid_path = None
    for upload in iter_records(batches):
        content = (
            upload.pop("content")
            if "content" in upload
            else filesystem.read_file(upload["location"])
        )
        with collector_paused():
            result, rows = _parse_file(
                upload["path"],
                content,
                None if upload["path"] == last_valid_path else sheet,
            )
        if only_first and result["status"] == OK:
            last_valid_path = upload["path"]
        yield {**upload, **result, "size_bytes": len(content)}
        for chunk in batched(rows, _ROWS_PER_RECORD):
            yield {
                "workbook_id": upload["workbook_id"],
                "is_1904": result["is_1904"],
                "content": list(chunk),
            }


def _parse_file(
    path: str, content: bytes, target_sheet: str | None
) -> tuple[Record, Iterable[SheetRow]]:
    name = posixpath.basename(path)
    if name.startswith("~$") or not name.lower().endswith(".xlsx"):
        return {"status": "skipped"}, []
    try:
        workbook = Workbook(content)
        headers = {
            sheet: workbook.headers(sheet)
            for sheet in _REQUIRED
            if sheet in workbook.sheets
        }
        result, rows = _validate_headers(headers), []
        for sheet in workbook.sheets:
            if sheet == target_sheet and result["status"] == OK:
                rows = _read_validated_rows(
                    workbook,
                    sheet,
                    [headers[sheet][header] for header in _REQUIRED[sheet]],
                )
            else:
                workbook.check(sheet)
    except MemoryError:
        raise
    except Exception:
        # Corrupt files raise many exception types. The content is already in memory, so none of them is transient.
        return {"status": "unreadable"}, []
    return {**result, "is_1904": workbook.is_1904}, rows


def _read_validated_rows(
    workbook: Workbook, sheet: str, columns: list[int]
) -> Iterable[SheetRow]:
    """Return a sheet's rows after checking that they all parse. Large sheets are read twice instead of buffered."""
    rows = workbook.rows(sheet, columns)
    buffered_rows = list(islice(rows, _HELD_ROWS))
    return workbook.rows(sheet, columns) if deque(rows, maxlen=1) else buffered_rows


def _validate_headers(headers: dict[str, dict[str, int]]) -> Record:
    for sheet in _REQUIRED:
        if sheet not in headers:
            return {"status": "missing_sheet", "first_missing": sheet}
    for sheet, required_headers in _REQUIRED.items():
        for header in required_headers:
            if header not in headers[sheet]:
                return {"status": "missing_column", "first_missing": header}
    return {"status": OK}


def _with_ids(files: DataFrame, id_table: Table) -> DataFrame:
    new_files, last_id = files, 0
    if id_table.exists():
        new_files = pin(files.join(id_table.read(), _FILE_VERSION, "left_anti"))
        last_id = id_table.read().agg(F.max("workbook_id")).first()[0] or 0
    numbered = build_skew_splitter(new_files, [], ["path"]).number(new_files, "place")
    id_table.write(
        numbered.select((F.col("place") + last_id).alias("workbook_id"), *_FILE_VERSION)
    )
    return id_table.read().join(files, _FILE_VERSION, "left_semi")


def _list_files_recursive(spark: SparkSession, folder: str, start: str) -> DataFrame:
    """List files under `start` on the executors, returning each file's relative `path`, size and modification time.

    Spark's binary file source would silently skip empty files and names that start with `_` or `.`.
    """

    def to_record(path: str, entry: FileInfo) -> Record:
        is_folder = entry.type == FileType.Directory
        return {
            "path": path,
            "size_bytes": entry.size,
            "modified": entry.mtime_ns or 0,
            "is_folder": is_folder,
        }

    def list_entries(batches: Batches) -> Iterator[Record]:
        for parent in iter_records(batches):
            arrow_fs, path = filesystem.resolve(
                posixpath.join(folder, parent["path"]).rstrip("/")
            )
            if (file_info := arrow_fs.get_file_info(path)).is_file:
                yield to_record(parent["path"], file_info)
                continue
            for entry in arrow_fs.get_file_info(FileSelector(path)):
                if entry.base_name != ID_INDEX:
                    yield to_record(
                        posixpath.join(parent["path"], entry.base_name), entry
                    )

    levels = []
    folders = spark.range(1, numPartitions=1).select(F.lit(start).alias("path"))
    while not folders.isEmpty():
        levels.append(
            pin(map_records(repartition_jobs(folders), list_entries, _LISTED))
        )
        folders = levels[-1].filter("is_folder")
    return reduce(DataFrame.union, levels).filter("NOT is_folder").select(_FILE_VERSION)
