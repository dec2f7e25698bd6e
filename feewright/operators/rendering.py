"""Render statement workbooks: a summary sheet with the amount due, and a detail sheet listing every visit.

Spark computes the cell values, then partitions and sorts the rows by workbook. Each task streams its rows
through the XLSX encoder, which spills a large workbook's compressed sheets to local disk until it is complete.
"""

import datetime as dt
import itertools
from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from operator import itemgetter

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feewright.conventions import FOOTER_LABEL
from feewright.functions.text import part_file_name, statement_file_name
from feewright.limits import Limits
from feewright.operators.paging import SHEET_ORDER, TEXT_COLUMNS
from feewright.operators.statements import LINE_MEASURES, LISTS
from feewright.schema import DETAIL_COLUMNS, LINE_KEYS
from feewright.sinks.cells import COLUMN_LETTERS, encode_rows, assign_sheet_rows
from feewright.sinks.xlsx import SUMMARY, WorkbookWriter
from feewright.tasks import Batches, Record, concat_adjacent_bytes, map_records

SUMMARY_COLUMNS = (*LINE_KEYS, *LINE_MEASURES)

# Maps the SQL predicate for each row type (detail, summary line, footer) to its cell expressions by column letter.
_LAYOUTS = {
    f"sheet != {SUMMARY}": dict(
        zip(
            COLUMN_LETTERS,
            ("shown_id", *(LISTS.get(name, name) for name in DETAIL_COLUMNS[1:])),
        )
    ),
    "row_id IS NULL": dict(zip(COLUMN_LETTERS, SUMMARY_COLUMNS)),
    "row_id IS NOT NULL": {"G": repr(FOOTER_LABEL), "H": "total"},
}
_NUMERIC_COLUMNS = {"shown_id", *SUMMARY_COLUMNS} - set(TEXT_COLUMNS)
_WORKBOOK_KEYS = ["payee", "run_id", "part"]
_SHEET_KEYS = [*_WORKBOOK_KEYS, "sheet"]
_CHUNK_BYTES = 1 << 20


def render_statements(
    rows: DataFrame,
    run_date: dt.date,
    limits: Limits = Limits(),
    keep: Sequence[str] = (),
) -> DataFrame:
    """Render every workbook as binary chunks, in rows of (`file_name`, `part`, `chunk_no`, `content`).

    `rows` is the output of `paging.sheet_rows`. Its `run_id` and `keep` columns are passed through to each chunk.
    A file's chunks are contiguous and in order.
    """
    # Sort by a hash first so that most comparisons between workbooks avoid comparing payee names.
    sorted_rows = rows.repartition(*_WORKBOOK_KEYS).sortWithinPartitions(
        F.xxhash64(*_WORKBOOK_KEYS), *_SHEET_KEYS, *SHEET_ORDER
    )
    encode = partial(_encode_workbooks, limits.cell_chars, keep)
    chunks = map_records(
        _select_cell_values(sorted_rows, keep),
        encode,
        "chunk_no long, content binary",
        [*_WORKBOOK_KEYS, *keep],
    )
    file_name = part_file_name(
        statement_file_name(F.col("payee"), run_date), F.col("part")
    )
    return chunks.withColumn("file_name", file_name).drop("payee")


def _select_cell_values(rows: DataFrame, keep: Sequence[str]) -> DataFrame:
    """Project sheet rows to the schema expected by `sinks.cells`."""

    def build_layout_case(name: str, values: Iterable[object]) -> str:
        cases = " ".join(
            f"WHEN {predicate} THEN {value}"
            for predicate, value in zip(_LAYOUTS, values, strict=True)
        )
        return f"CASE {cases} END AS {name}"

    def build_numeric_bitmask(cells: dict[str, str]) -> int:
        return sum(
            1 << COLUMN_LETTERS.index(letter)
            for letter, name in cells.items()
            if name in _NUMERIC_COLUMNS
        )

    layouts = _LAYOUTS.values()
    return rows.selectExpr(
        *_SHEET_KEYS,
        *keep,
        "sequel IS NOT NULL AS is_sequel",
        "footer_row AS fixed_row",
        f"sheet = {SUMMARY} AS merges",
        build_layout_case("numbers", map(build_numeric_bitmask, layouts)),
        *(
            build_layout_case(
                letter, (f"string({cells.get(letter, 'NULL')})" for cells in layouts)
            )
            for letter in COLUMN_LETTERS
        ),
    )


def _encode_workbooks(
    cell_chars: int, keep: Sequence[str], batches: Batches
) -> Iterator[Record]:
    encoded = (
        encode_rows(batch, [*_SHEET_KEYS, *keep], cell_chars)
        for batch in assign_sheet_rows(batches, _SHEET_KEYS)
    )
    for _, fragments in itertools.groupby(
        concat_adjacent_bytes(encoded, _SHEET_KEYS, ["xml", "repeats", "rests"]),
        itemgetter(*_WORKBOOK_KEYS),
    ):
        workbook, metadata = WorkbookWriter(), {}
        for fragment in fragments:
            workbook.add(
                fragment.pop("sheet"),
                fragment.pop("xml"),
                fragment.pop("repeats"),
                fragment.pop("rests"),
            )
            metadata |= {
                name: value for name, value in fragment.items() if value is not None
            }
        for chunk_no, content in enumerate(workbook.close_in_chunks(_CHUNK_BYTES)):
            yield {**metadata, "chunk_no": chunk_no, "content": content}
