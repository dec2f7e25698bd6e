"""Decode sheets encoded by `sinks.cells`, combining multiple workbooks per Arrow batch."""

import io
import itertools
import re
import zipfile
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from decimal import Decimal
from operator import itemgetter
from typing import IO, NamedTuple
from xml.sax.saxutils import unescape

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from feewright.conventions import FOOTER_LABEL
from feewright.sinks.cells import COLUMN_LETTERS, MERGED_COLUMN_LETTERS
from feewright.sinks.xlsx import DETAIL, OVERFLOW, SHEETS, SUMMARY, sheet_member_path
from feewright.sources.xlsx import decode_escapes
from feewright.tasks import Record

Content = bytes | IO[bytes]

_BLOCK_BYTES = 2 << 20
_ROW_END = b"</row>"
_FIRST_INDEX_PATTERN = re.compile(rb'<row r="2"><c r="A2"><v>([^<]+)')
_FOOTER_PATTERN = re.compile(
    rb'<c r="G\d+"[^>]*><is><t>%b</t></is></c><c r="H\d+"><v>([^<]+)'
    % FOOTER_LABEL.encode()
)


class _Block(NamedTuple):
    file_name: str
    xml: bytes
    # UTF-8 text from the overflow sheet for the block's last row, keyed by column letter.
    rests: dict[str, bytearray]


def read_workbook_stats(content: Content) -> Record:
    """Return the detail sheet's first row ID and row count, the summary line count and the footer total."""
    workbook = _open(content)
    detail_rows, first_id_match = 0, None
    for block in _iter_row_blocks(workbook, DETAIL):
        detail_rows += block.count(_ROW_END) + 1
        first_id_match = first_id_match or _FIRST_INDEX_PATTERN.match(block)
    summary_rows, block = 0, b""
    for block in _iter_row_blocks(workbook, SUMMARY):
        summary_rows += block.count(_ROW_END) + 1
    footer_match = _FOOTER_PATTERN.search(block, block.rfind(b"<row "))
    return {
        "first_row_id": int(first_id_match[1]) if first_id_match else None,
        "detail_rows": detail_rows,
        "line_count": summary_rows - bool(footer_match),
        "amount_due": Decimal(footer_match[1].decode()) if footer_match else None,
    }


def decode_sheets(
    files: Iterable[tuple[str, Content]], sheet: int
) -> Iterator[pa.RecordBatch]:
    """Yield batches of `file_name`, `sheet_row` and cells `A` to `J` as strings.

    Overflow text is restored and merged cells are forward-filled. Instead of the header, sheet row 1 holds
    any text continued from the last row of the previous part.
    """
    last_values: dict[str, pa.Scalar] = {}
    for blocks in _iter_block_batches(files, sheet):
        columns = _decode_blocks(blocks)
        for letter in MERGED_COLUMN_LETTERS if sheet == SUMMARY else ():
            columns[letter] = pc.fill_null_forward(columns[letter]).fill_null(
                last_values.get(letter)
            )
            last_values[letter] = columns[letter][-1]
        yield pa.record_batch(columns)


def _open(content: Content) -> zipfile.ZipFile:
    workbook = zipfile.ZipFile(
        io.BytesIO(content) if isinstance(content, bytes) else content
    )
    # Seeking to a negative file offset would surface as an I/O error rather than a corrupt workbook.
    if any(member.header_offset < 0 for member in workbook.infolist()):
        raise zipfile.BadZipFile("the start of the workbook is missing")
    return workbook


def _iter_block_batches(
    files: Iterable[tuple[str, Content]], sheet: int
) -> Iterator[list[_Block]]:
    blocks, size = [], 0
    for file_name, content in files:
        for block in _iter_blocks(file_name, _open(content), sheet):
            blocks.append(block)
            if (
                size := size + len(block.xml) + sum(map(len, block.rests.values()))
            ) >= _BLOCK_BYTES:
                yield blocks
                blocks, size = [], 0
    if blocks:
        yield blocks


def _iter_blocks(
    file_name: str, workbook: zipfile.ZipFile, sheet: int
) -> Iterator[_Block]:
    """Stream a sheet together with the overflow sheet, ending a block at each row that has overflow text."""
    overflow_rows = _iter_overflow_text(workbook, sheet)
    sentinel = (0, {})
    continued_row, overflow_text = next(overflow_rows, sentinel)
    if continued_row == 1:
        yield _Block(file_name, b'<row r="1">', overflow_text)
        continued_row, overflow_text = next(overflow_rows, sentinel)
    for xml in _iter_row_blocks(workbook, sheet):
        start = 0
        while (
            overflow_text
            and (row_start := xml.find(b'<row r="%d">' % continued_row, start)) >= 0
        ):
            if (end := xml.find(_ROW_END, row_start)) < 0:
                end = len(xml)
            yield _Block(file_name, xml[start:end], overflow_text)
            start = end + len(_ROW_END)
            continued_row, overflow_text = next(overflow_rows, sentinel)
        if start < len(xml):
            yield _Block(file_name, xml[start:], {})


def _iter_overflow_text(
    workbook: zipfile.ZipFile, sheet: int
) -> Iterator[tuple[int, dict[str, bytearray]]]:
    """Yield (row number, overflow text by column letter) for each overflowing row of the sheet, in order."""

    def iter_chunks() -> Iterator[tuple[int, str, bytes]]:
        for xml in (
            _iter_row_blocks(workbook, OVERFLOW)
            if sheet_member_path(OVERFLOW) in workbook.namelist()
            else ()
        ):
            batch = pa.record_batch(_decode_blocks([_Block("", xml, {})]))
            batch = batch.filter(pc.equal(batch["A"], SHEETS[sheet].name))
            columns = (
                batch["C"].cast(pa.int64()),
                batch["B"],
                batch["D"].cast(pa.binary()),
            )
            yield from zip(*(column.to_pylist() for column in columns))

    for sheet_row, row_chunks in itertools.groupby(iter_chunks(), itemgetter(0)):
        overflow_text = defaultdict(bytearray)
        for _, letter, text in row_chunks:
            overflow_text[letter] += text
        yield sheet_row, overflow_text


def _decode_blocks(blocks: Sequence[_Block]) -> dict[str, pa.Array]:
    rows = pc.split_pattern(
        pa.array([block.xml for block in blocks], pa.string()), _ROW_END
    )
    # Split each row into its opening tag followed by its cells, each starting with its column letter.
    tokens = pc.split_pattern(rows.flatten(), '<c r="')
    sheet_rows = pc.utf8_slice_codeunits(
        pc.list_element(tokens, 0), len('<row r="'), -len('">')
    ).cast(pa.int64())
    cells = tokens.flatten()
    row_indices = pc.list_parent_indices(tokens).to_numpy()
    column_indices = (
        pc.index_in(
            pc.utf8_slice_codeunits(cells, 0, 1), pa.array(list(COLUMN_LETTERS))
        )
        .fill_null(-1)
        .to_numpy()
    )
    values = _extract_cell_values(cells)

    file_names = pa.array([block.file_name for block in blocks]).take(
        pc.list_parent_indices(rows)
    )
    columns = {"file_name": file_names, "sheet_row": sheet_rows}
    for column_index, letter in enumerate(COLUMN_LETTERS):
        cell_indices = np.flatnonzero(column_indices == column_index)
        cell_index_by_row = np.full(len(sheet_rows), -1)
        cell_index_by_row[row_indices[cell_indices]] = cell_indices
        columns[letter] = values.take(
            pa.array(cell_index_by_row, mask=cell_index_by_row < 0)
        )

    patched_columns = {}
    for block, stop in zip(blocks, rows.offsets.to_pylist()[1:]):
        for letter, overflow_text in block.rests.items():
            texts = patched_columns.get(letter) or patched_columns.setdefault(
                letter, columns[letter].cast(pa.binary()).to_pylist()
            )
            texts[stop - 1] = (texts[stop - 1] or b"") + overflow_text
    return columns | {
        letter: pa.array(texts, pa.string())
        for letter, texts in patched_columns.items()
    }


def _extract_cell_values(cells: pa.Array) -> pa.Array:
    """Extract and unescape the text between each cell's last opening tag and first closing tag."""
    prefixes = pc.list_element(pc.split_pattern(cells, "</", max_splits=1), 0)
    values = pc.list_element(
        pc.split_pattern(prefixes, ">", max_splits=1, reverse=True), 1
    )
    is_escaped = pc.or_(
        pc.match_substring(values, "&"), pc.match_substring(values, "_x")
    )
    unescaped = [
        decode_escapes(unescape(text)) for text in values.filter(is_escaped).to_pylist()
    ]
    return (
        pc.replace_with_mask(values, is_escaped, pa.array(unescaped, pa.string()))
        if unescaped
        else values
    )


def _iter_row_blocks(workbook: zipfile.ZipFile, sheet: int) -> Iterator[bytes]:
    """Yield a sheet's XML in blocks of complete rows, omitting the header and each block's final closing tag."""
    with workbook.open(sheet_member_path(sheet)) as source:
        buffer = source.read(_BLOCK_BYTES).partition(_ROW_END)[2]
        while True:
            rows, _, buffer = buffer.rpartition(_ROW_END)
            if rows:
                yield rows
            if buffer.startswith(b"</sheetData>") or not (
                chunk := source.read(_BLOCK_BYTES)
            ):
                return
            buffer += chunk
