"""Encode sorted rows of cell values as SpreadsheetML (ECMA-376), one Arrow batch at a time.

Columns `A` to `J` hold the cell values as strings, and `numbers` is a bitmask of the numeric cells.
"""

import itertools
import json
import re
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from feewright.tasks import Batches

COLUMN_LETTERS = "ABCDEFGHIJ"
# On the summary sheet, cells in these columns are merged vertically while they and all cells to their left repeat.
MERGED_COLUMN_LETTERS = "ABCDE"

# The XML that follows a cell's reference and its value, by cell type: number, text and whitespace-preserving text.
# Text is always written as an inline string, so it is never interpreted as a formula.
_NUMBER, _TEXT, _EXACT_TEXT = range(3)
_CELL_OPEN_TAGS = (
    '"><v>',
    '" t="inlineStr"><is><t>',
    '" t="inlineStr"><is><t xml:space="preserve">',
)
_CELL_CLOSE_TAGS = ("</v></c>", "</t></is></c>", "</t></is></c>")

_NEEDS_ESCAPING_PATTERN = r"[&<>\x00-\x1f\x{fffe}\x{ffff}]|_x|^ | $"
# Matches markup, characters that XML forbids or normalizes, and underscores that would start an escape sequence.
_SPECIAL_CHARS_PATTERN = re.compile(
    r"[&<>\x00-\x08\x0b-\x1f\ufffe\uffff]|_(?=x[0-9A-Fa-f]{4})"
)
_MERGED_ROW_PATTERNS = {
    letter: re.compile(b"[%d-9]+" % column_no)
    for column_no, letter in enumerate(MERGED_COLUMN_LETTERS, start=1)
}
_RANGES_PER_CHUNK = 2_000
_XML_ENTITIES = {"&": "&amp;", "<": "&lt;", ">": "&gt;"}


def assign_sheet_rows(
    batches: Batches, sheet_key: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """Add `sheet_row` (starting at 2 per sheet) and `repeats` (the number of leading cells merged with the row above).

    Only rows flagged `merges` are merged. Continuation rows (`is_sequel`) extend the previous row and share its
    row number. The last row of a sheet may override its row number with `fixed_row`.
    """
    previous_row = None
    for batch in batches:
        is_new_row = ~_to_bool_mask(batch["is_sequel"])
        is_new_sheet = ~_equal_to_row_above(batch, previous_row, sheet_key).all(axis=0)
        sheet_rows = is_new_row.cumsum() + (
            1 if previous_row is None else previous_row["sheet_row"][0].as_py()
        )
        sheet_rows -= np.maximum.accumulate(
            np.where(is_new_sheet, sheet_rows - is_new_row - 1, 0)
        )
        can_merge = _to_bool_mask(batch["merges"]) & (sheet_rows > 2)
        merge_mask = (
            _equal_to_row_above(batch, previous_row, MERGED_COLUMN_LETTERS) & can_merge
            | ~is_new_row
        ).cumprod(axis=0)
        numbered_batch = batch.append_column(
            "sheet_row", pc.coalesce(batch["fixed_row"], sheet_rows)
        )
        numbered_batch = numbered_batch.append_column("repeats", merge_mask.sum(axis=0))
        yield numbered_batch
        previous_row = numbered_batch[-1:]


def encode_rows(
    batch: pa.RecordBatch, keep: Sequence[str], max_cell_chars: int
) -> pa.RecordBatch:
    """Encode a batch from `assign_sheet_rows` as the `keep` columns plus three strings to concatenate across rows.

    `xml` is the encoded row, and `repeats` is one digit per mergeable row. `rests` has one JSON line of
    (column letter, sheet row, text) for each chunk of text that overflows its cell.
    """
    row_numbers = batch["sheet_row"].cast(pa.string())
    overflow_lines = [""] * batch.num_rows
    cells = [
        _encode_column(batch, letter, row_numbers, max_cell_chars, overflow_lines)
        for letter in COLUMN_LETTERS
    ]
    xml = pc.binary_join_element_wise(
        '<row r="', row_numbers, '">', *cells, "</row>", "", null_handling="replace"
    )
    can_merge = pc.and_not(batch["merges"], batch["is_sequel"])
    encoded_columns = {
        "xml": pc.if_else(batch["is_sequel"], "", xml),
        "repeats": pc.if_else(can_merge, batch["repeats"].cast(pa.string()), ""),
        "rests": pa.array(overflow_lines),
    }
    return pa.record_batch({name: batch[name] for name in keep} | encoded_columns)


def encode_row(sheet_row: int, values: Sequence[str | int], style: int = 0) -> bytes:
    """Encode a single row as XML. Used for headers and the overflow sheet."""
    xml = f'<row r="{sheet_row}">'
    for letter, value in zip(COLUMN_LETTERS, values):
        cell_type = _EXACT_TEXT if isinstance(value, str) else _NUMBER
        if value != "":
            xml += f'<c r="{letter}{sheet_row}" s="{style}{_CELL_OPEN_TAGS[cell_type]}{_escape(str(value))}{_CELL_CLOSE_TAGS[cell_type]}'
    return f"{xml}</row>".encode()


def encode_merged_ranges(merge_counts: bytes) -> Iterator[bytes]:
    """Yield the `mergeCells` XML in chunks, given the concatenated `repeats` digits of an entire sheet."""
    if not (
        count := sum(
            1
            for pattern in _MERGED_ROW_PATTERNS.values()
            for _ in pattern.finditer(merge_counts)
        )
    ):
        return
    ranges = (
        f'<mergeCell ref="{letter}{match.start() + 1}:{letter}{match.end() + 1}"/>'
        for letter, pattern in _MERGED_ROW_PATTERNS.items()
        for match in pattern.finditer(merge_counts)
    )
    yield b'<mergeCells count="%d">' % count
    yield from (
        "".join(chunk).encode()
        for chunk in itertools.batched(ranges, _RANGES_PER_CHUNK)
    )
    yield b"</mergeCells>"


def _encode_column(
    batch: pa.RecordBatch,
    letter: str,
    row_numbers: pa.Array,
    max_cell_chars: int,
    overflow_lines: list[str],
) -> pa.Array:
    """Return the cell XML for one column, null for blank cells. Appends overflow text to `overflow_lines` in place."""
    column_index = COLUMN_LETTERS.index(letter)
    is_continuation = _to_bool_mask(batch["is_sequel"])
    is_number = batch["numbers"].to_numpy() >> column_index & 1 == 1
    visible_indices = pa.array(
        np.arange(batch.num_rows), mask=batch["repeats"].to_numpy() > column_index
    )
    values = batch[letter].cast(pa.string()).take(visible_indices)
    may_overflow = pc.greater(
        pc.binary_length(values), np.where(is_continuation, 0, max_cell_chars)
    )
    needs_slow_path = (
        _to_bool_mask(
            pc.or_(
                pc.match_substring_regex(values, _NEEDS_ESCAPING_PATTERN), may_overflow
            )
        )
        & ~is_number
    )

    replacements = []
    for row in np.flatnonzero(needs_slow_path):
        chunks = _pieces(values[row].as_py(), max_cell_chars)
        replacements.append(None if is_continuation[row] else _escape(chunks.pop(0)))
        overflow_lines[row] += "".join(
            json.dumps([letter, batch["sheet_row"][row].as_py(), text]) + "\n"
            for text in chunks
        )
    if replacements:
        values = pc.replace_with_mask(
            values, needs_slow_path, pa.array(replacements, pa.string())
        )

    cell_types = np.select([is_number, needs_slow_path], [_NUMBER, _EXACT_TEXT], _TEXT)
    open_tags, close_tags = (
        pa.array(tags).take(cell_types) for tags in (_CELL_OPEN_TAGS, _CELL_CLOSE_TAGS)
    )
    return pc.binary_join_element_wise(
        f'<c r="{letter}', row_numbers, open_tags, values, close_tags, ""
    )


def _pieces(text: str, max_cell_chars: int) -> list[str]:
    if len(text.encode("utf-16-le")) <= 2 * max_cell_chars:
        return [text]
    # The limit is measured in UTF-16 code units, and a code point takes at most two.
    chunk_size = max_cell_chars // 2
    return [
        text[start : start + chunk_size] for start in range(0, len(text), chunk_size)
    ]


def _escape(text: str) -> str:
    return _SPECIAL_CHARS_PATTERN.sub(
        lambda match: _XML_ENTITIES.get(match[0]) or f"_x{ord(match[0]):04X}_", text
    )


def _equal_to_row_above(
    batch: pa.RecordBatch, previous_row: pa.RecordBatch | None, columns: Sequence[str]
) -> np.ndarray:
    """Return one mask per column of values equal to the row above. `previous_row` is the previous batch's last row."""
    masks = []
    for name in columns:
        previous_value = (
            pa.nulls(1, batch[name].type)
            if previous_row is None
            else previous_row[name]
        )
        masks.append(
            _to_bool_mask(
                pc.equal(
                    batch[name], pa.concat_arrays([previous_value, batch[name][:-1]])
                )
            )
        )
    return np.array(masks)


def _to_bool_mask(values: pa.Array) -> np.ndarray:
    return values.fill_null(False).to_numpy(zero_copy_only=False)
