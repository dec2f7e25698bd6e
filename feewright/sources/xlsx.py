"""Extract raw cell values for selected columns from a single XLSX file. Type casting is left to Spark."""

import functools
import io
import posixpath
import re
import zipfile
from collections.abc import Iterator, Sequence
from typing import NamedTuple
from xml.etree import ElementTree
from xml.etree.ElementTree import Element
from xml.parsers import expat

_BLOCK_BYTES = 1 << 20
_HEADER_BYTES = 1 << 11
_ESCAPE_PATTERN = re.compile("_x([0-9A-Fa-f]{4})_")
_MAX_ROW_NUMBER = 2**31 - 1


class SheetRow(NamedTuple):
    sheet_row: int
    # Bitmask: bit n is set if cell n is numeric rather than text.
    numbers: int
    cells: list[str | None]


class Workbook:
    """An in-memory XLSX file. ZIP and XML errors from corrupt files propagate to the caller."""

    def __init__(self, content: bytes):
        self._zip = zipfile.ZipFile(io.BytesIO(content))
        (workbook_part,) = (
            part_name
            for rel_type, part_name in self._links("").values()
            if rel_type == "officeDocument"
        )
        root = ElementTree.fromstring(self._zip.read(workbook_part))
        self._ns = root.tag.removesuffix("workbook")
        rels = self._links(workbook_part)
        self.sheets = {
            sheet.get("name"): rels[rel_id][1]
            for sheet in root.find(f"{self._ns}sheets")
            for attribute, rel_id in sheet.items()
            if attribute.endswith("}id")
        }
        self.is_1904 = any(
            item.get("date1904") in ("1", "true")
            for item in root.iter(f"{self._ns}workbookPr")
        )
        self._shared = [
            self._rich_text(item)
            for rel_type, part_name in rels.values()
            if rel_type == "sharedStrings"
            for item in self._children(part_name, "sst", _BLOCK_BYTES)
        ]

    def check(self, sheet: str) -> None:
        """Raise if the sheet's XML is truncated or malformed. Much faster than reading its rows."""
        parser = expat.ParserCreate(namespace_separator="}")
        with self._zip.open(self.sheets[sheet]) as source:
            while block := source.read(_BLOCK_BYTES):
                parser.Parse(block)
        parser.Parse(b"", True)

    def headers(self, sheet: str) -> dict[str, int]:
        """Map each header in row 1 to its column number, using the leftmost column for duplicates."""
        first_row = next(
            self._children(self.sheets[sheet], "sheetData", _HEADER_BYTES), None
        )
        if first_row is None or int(first_row.get("r", 1)) != 1:
            return {}
        return {
            text: column
            for column, text, _ in sorted(self._cells(first_row), reverse=True)
        }

    def rows(self, sheet: str, columns: Sequence[int]) -> Iterator[SheetRow]:
        """Yield the rows below the header that have a value in at least one of `columns`."""
        index_by_column = {column: index for index, column in enumerate(columns)}
        sheet_row = 0
        for row in self._children(self.sheets[sheet], "sheetData", _BLOCK_BYTES):
            sheet_row = int(row.get("r", sheet_row + 1))
            if sheet_row > _MAX_ROW_NUMBER:
                raise ValueError(f"there is no row {sheet_row}")
            cells, numeric_mask = [None] * len(columns), 0
            for column, text, is_number in self._cells(row):
                if (index := index_by_column.get(column)) is not None:
                    cells[index] = text
                    numeric_mask |= is_number << index
            if sheet_row > 1 and any(cells):
                yield SheetRow(sheet_row, numeric_mask, cells)

    def _cells(self, row: Element) -> Iterator[tuple[int, str, bool]]:
        """Yield (column, text, is_number) for each cell, skipping empty and error cells."""
        column, value_tag = 0, f"{self._ns}v"
        for cell in row:
            address = cell.get("r")
            cell_type = cell.get("t", "n")
            column = (
                _column_number(address.rstrip("0123456789")) if address else column + 1
            )
            if cell_type == "inlineStr":
                text = self._rich_text(cell.find(f"{self._ns}is"))
            elif not (text := cell.findtext(value_tag)) or cell_type == "e":
                continue
            elif cell_type == "s":
                text = self._shared[int(text)]
            elif cell_type == "str":
                text = decode_escapes(text)
            if text:
                yield column, text, cell_type == "n"

    def _rich_text(self, item: Element | None) -> str:
        """Concatenate a string item's plain text and rich text runs, ignoring phonetic guides."""
        text = ""
        for child in () if item is None else item:
            tag = child.tag[len(self._ns) :]
            if tag == "t":
                text += child.text or ""
            elif tag == "r":
                text += child.findtext(f"{self._ns}t", "")
        return decode_escapes(text) if "_x" in text else text

    def _children(
        self, part_name: str, parent_tag: str, block_bytes: int
    ) -> Iterator[Element]:
        """Stream an element's children to avoid holding a large sheet's full XML tree in memory."""
        builder = ElementTree.TreeBuilder()
        document = builder.start("document", {})
        parser = ElementTree.XMLParser(target=builder)
        with self._zip.open(part_name) as source:
            while block := source.read(block_bytes):
                parser.feed(block)
                parent = next(document.iter(self._ns + parent_tag), [])
                yield from parent[:-1]
                del parent[:-1]
        parser.close()
        yield from next(document.iter(self._ns + parent_tag), [])

    def _links(self, part_name: str) -> dict[str, tuple[str, str]]:
        """Return a package part's relationships as a mapping of id to (type, target path)."""
        folder, base_name = posixpath.split(part_name)
        rels = ElementTree.fromstring(
            self._zip.read(posixpath.join(folder, "_rels", f"{base_name}.rels"))
        )
        return {
            rel.get("Id"): (
                posixpath.basename(rel.get("Type")),
                posixpath.normpath(posixpath.join(folder, rel.get("Target"))).lstrip(
                    "/"
                ),
            )
            for rel in rels
        }


@functools.lru_cache(maxsize=16_384)
def _column_number(letters: str) -> int:
    return functools.reduce(
        lambda acc, letter: acc * 26 + ord(letter) - ord("A") + 1, letters.upper(), 0
    )


def decode_escapes(text: str) -> str:
    """Decode `_xHHHH_` escapes, each of which represents one UTF-16 code unit."""
    code_units = _ESCAPE_PATTERN.sub(lambda match: chr(int(match[1], 16)), text)
    return code_units.encode("utf-16-le", "surrogatepass").decode(
        "utf-16-le", "replace"
    )
