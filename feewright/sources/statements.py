"""Read statement workbooks for reconciliation against the ledger.

The readers take a file manifest (`file_name`, `location`), as returned by `sinks.files.write_files`. If it has an
`offset` column, as from `archives.inspect_files`, each file is the ZIP member starting at that offset. Content
split across overflow sheets and additional parts is reassembled.
"""

import struct
import zipfile
import zlib
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feewright.conventions import FOOTER_LABEL
from feewright.functions.money import sum_amount
from feewright.functions.text import (
    strip_part_suffix,
    parse_part_index,
    parse_statement_payee,
)
from feewright.operators.ordering import ordered_concat_aggs
from feewright.operators.rendering import SUMMARY_COLUMNS
from feewright.operators.statements import LISTS
from feewright.schema import AMOUNT, DETAIL_COLUMNS, FEE, LINE_KEYS
from feewright.sinks.cells import COLUMN_LETTERS
from feewright.sinks.xlsx import DETAIL, SUMMARY
from feewright.sources.cells import Content, decode_sheets, read_workbook_stats
from feewright.storage import filesystem
from feewright.storage.workspace import prepare_skew_join_lookup, pin
from feewright.tasks import (
    Batches,
    Record,
    iter_blocks,
    buffered,
    repartition_jobs,
    map_batches,
    map_records,
    iter_records,
)

STATS_SCHEMA = (
    f"first_row_id long, detail_rows long, line_count long, amount_due {AMOUNT}"
)

# ZIP local file header fields: compression method, compressed size, file name length and extra field length.
_MEMBER_HEADER = struct.Struct("<8xH8xL4x2H")


def read_summaries(files_df: DataFrame) -> DataFrame:
    """Return all summary sheet lines with merged cells forward-filled. The footer is each statement's last line."""
    is_line = F.col("quantity") != FOOTER_LABEL
    line_columns = {
        name: F.when(is_line, F.col(name)) for name in (*LINE_KEYS, "quantity")
    }
    line_columns["payee"] = line_columns["payee"].otherwise(
        parse_statement_payee(strip_part_suffix(F.col("file_name")))
    )
    rows_df = _read_sheets(files_df, SUMMARY, SUMMARY_COLUMNS).withColumns(line_columns)
    numeric_columns = {
        name: F.col(name).cast(dtype)
        for name, dtype in {"fee": FEE, "quantity": "long", "total": AMOUNT}.items()
    }
    return rows_df.withColumns(numeric_columns).selectExpr(
        "payee", "row_no AS line_no", *SUMMARY_COLUMNS[1:]
    )


def read_details(files_df: DataFrame) -> DataFrame:
    """Return all visits on the detail sheets, each with its position in its statement (`detail_no`)."""
    rows_df = _read_sheets(files_df, DETAIL, DETAIL_COLUMNS)
    return rows_df.selectExpr(
        "CAST(row_id AS long)",
        "payee",
        "row_no AS detail_no",
        *DETAIL_COLUMNS[2:-1],
        f"CAST(fee AS {FEE})",
    )


def read_statement_stats(files_df: DataFrame) -> DataFrame:
    """Return each statement's `payee`, first row ID, row count per sheet and footer amount."""

    def read_partition_stats(batches: Batches) -> Iterator[Record]:
        for file in iter_records(batches):
            with buffered(_iter_file_content(file)) as content:
                yield file | read_workbook_stats(content)

    stats_df = map_records(
        repartition_jobs(files_df),
        read_partition_stats,
        STATS_SCHEMA,
        keep=["file_name"],
    )
    payee = parse_statement_payee(strip_part_suffix(F.col("file_name"))).alias("payee")
    return stats_df.groupBy(payee).agg(*part_stats_aggs())


def part_stats_aggs() -> list[Column]:
    """Return aggregate expressions that roll up per-part `STATS_SCHEMA` columns to the document level."""
    return [
        F.min("first_row_id").alias("first_row_id"),
        F.sum("detail_rows").alias("detail_rows"),
        F.sum("line_count").alias("line_count"),
        sum_amount("amount_due").alias("amount_due"),
    ]


def _read_sheets(files_df: DataFrame, sheet: int, columns: Sequence[str]) -> DataFrame:
    """Read one sheet's cells as strings, numbering `row_no` consecutively across the parts of each statement."""
    part_columns = {
        "document": strip_part_suffix(F.col("file_name")),
        "part": parse_part_index(F.col("file_name")),
    }
    files_df = files_df.withColumns(part_columns)
    multipart_docs_df = files_df.filter("part > 0").select("document")
    if multipart_docs_df.isEmpty():
        return _read_files(files_df, sheet, columns)

    rows_df = pin(
        _read_files(
            files_df.join(multipart_docs_df, "document", "left_semi"), sheet, columns
        )
    )
    prior_parts_window = (
        Window.partitionBy("document")
        .orderBy("part")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    parts_df = (
        rows_df.groupBy("file_name")
        .agg(F.max("row_no").alias("rows"))
        .withColumns(part_columns)
    )
    parts_df = parts_df.withColumn(
        "rows_before", F.coalesce(F.sum("rows").over(prior_parts_window), F.lit(0))
    )
    rows_df = rows_df.join(prepare_skew_join_lookup(parts_df), "file_name").withColumn(
        "row_no", F.expr("rows_before + row_no")
    )

    is_continuation = F.expr("row_no = rows_before")
    assembled_df = rows_df.filter(~is_continuation)
    if not rows_df.filter(is_continuation).isEmpty():
        concat_aggs = ordered_concat_aggs("part", list(LISTS.values()), separator="")
        by_row = rows_df.filter(is_continuation).groupBy("document", "row_no")
        continuations_df = by_row.agg(
            *(expr.alias(f"rest_{name}") for name, expr in concat_aggs.items())
        )
        assembled_df = assembled_df.join(
            continuations_df, ["document", "row_no"], "left"
        )
        assembled_df = assembled_df.withColumns(
            {
                name: F.expr(f"{name} || coalesce(rest_{name}, '')")
                for name in concat_aggs
            }
        )
    single_part_df = _read_files(
        files_df.join(multipart_docs_df, "document", "left_anti"), sheet, columns
    )
    return single_part_df.unionByName(assembled_df.select(single_part_df.columns))


def _read_files(files_df: DataFrame, sheet: int, columns: Sequence[str]) -> DataFrame:
    def iter_contents(batches: Batches) -> Iterator[tuple[str, Content]]:
        for file in iter_records(batches):
            with buffered(_iter_file_content(file)) as content:
                yield file["file_name"], content

    def decode_partition(batches: Batches) -> Iterator[pa.RecordBatch]:
        return decode_sheets(iter_contents(batches), sheet)

    schema = ", ".join(
        [
            "file_name string",
            "sheet_row long",
            *(f"{letter} string" for letter in COLUMN_LETTERS),
        ]
    )
    file_columns = [
        name for name in ("file_name", "location", "offset") if name in files_df.columns
    ]
    cells_df = map_batches(
        repartition_jobs(files_df.select(file_columns)), decode_partition, schema
    )
    return cells_df.selectExpr(
        "file_name",
        "sheet_row - 1 AS row_no",
        *(f"{letter} AS {name}" for letter, name in zip(COLUMN_LETTERS, columns)),
    )


def _iter_file_content(file: Record) -> Iterator[bytes]:
    """Stream a file's bytes. ZIP members are read by offset because `zipfile` would load the full central directory."""
    with filesystem.open_file(file["location"]) as source:
        if "offset" not in file:
            yield from iter_blocks(source)
            return
        method, compressed_size, *field_lengths = _MEMBER_HEADER.unpack(
            source.read_at(_MEMBER_HEADER.size, file["offset"])
        )
        source.seek(
            data_offset := file["offset"] + _MEMBER_HEADER.size + sum(field_lengths)
        )
        if method == zipfile.ZIP_STORED:
            yield from iter_blocks(source.get_stream(data_offset, compressed_size))
            return
        decompressor = zlib.decompressobj(-zlib.MAX_WBITS)
        for block in iter_blocks(source):
            yield decompressor.decompress(block)
            if decompressor.eof:
                return
