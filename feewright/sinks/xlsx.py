"""Build the XLSX container for the rows encoded by `sinks.cells`."""

import functools
import io
import json
import struct
import zlib
from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

from feewright import conventions
from feewright.sinks.cells import encode_row, encode_merged_ranges
from feewright.tasks import iter_blocks, create_spill_buffer


class Sheet(NamedTuple):
    name: str
    headers: Sequence[str]
    widths: Sequence[int]


SUMMARY, DETAIL, OVERFLOW = 1, 2, 3
SHEETS = {
    SUMMARY: Sheet(
        conventions.SUMMARY_SHEET,
        conventions.SUMMARY_HEADERS,
        conventions.SUMMARY_WIDTHS,
    ),
    DETAIL: Sheet(
        conventions.DETAIL_SHEET, conventions.DETAIL_HEADERS, conventions.DETAIL_WIDTHS
    ),
    OVERFLOW: Sheet(
        conventions.OVERFLOW_SHEET,
        conventions.OVERFLOW_HEADERS,
        conventions.OVERFLOW_WIDTHS,
    ),
}

# ECMA-376 namespaces and content types.
_SPREADSHEET_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
_PACKAGE_NS = "http://schemas.openxmlformats.org/package/2006"
_RELATIONSHIPS_NS = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)
_CONTENT_TYPE_PREFIX = "application/vnd.openxmlformats-officedocument.spreadsheetml"
_RELATIONSHIPS_CONTENT_TYPE = "application/vnd.openxmlformats-package.relationships+xml"

# Style 0 top-aligns a value in its merged range; style 1 is the bold header.
_STYLES_XML = (
    f'<styleSheet xmlns="{_SPREADSHEET_NS}"><fonts count="2"><font><sz val="11"/><name val="Calibri"/></font>'
    '<font><b/><sz val="11"/><name val="Calibri"/></font></fonts><fills count="2">'
    '<fill><patternFill patternType="none"/></fill><fill><patternFill patternType="gray125"/></fill></fills>'
    '<borders count="1"><border/></borders><cellStyleXfs count="1"><xf/></cellStyleXfs><cellXfs count="2">'
    '<xf applyAlignment="1"><alignment vertical="top"/></xf><xf fontId="1" applyFont="1"/></cellXfs>'
    "</styleSheet>"
)
_XML_DECLARATION = b'<?xml version="1.0" encoding="UTF-8" standalone="yes"?>\n'


class Member(NamedTuple):
    """A compressed ZIP member of the XLSX container."""

    name: str
    crc: int
    size: int
    deflated_size: int
    deflated: Iterable[bytes]


class MemberWriter:
    """Incrementally compresses one XML member of the container."""

    def __init__(self, name: str, start: bytes):
        self._name = name
        self._crc = 0
        self._size = 0
        self._deflated = create_spill_buffer()
        self._deflater = zlib.compressobj(1, wbits=-zlib.MAX_WBITS)
        self.write(_XML_DECLARATION + start)

    def write(self, xml: bytes) -> None:
        self._crc = zlib.crc32(xml, self._crc)
        self._size += len(xml)
        self._deflated.write(self._deflater.compress(xml))

    def close(self) -> Member:
        """Flush the compressor and return the member. Its bytes can only be consumed once."""
        self._deflated.write(self._deflater.flush())
        return Member(
            self._name, self._crc, self._size, self._deflated.tell(), self._drain()
        )

    def _drain(self) -> Iterator[bytes]:
        with self._deflated as buffer:
            buffer.seek(0)
            yield from iter_blocks(buffer)


class WorkbookWriter:
    """Writes one statement workbook deterministically: the same rows always produce the same bytes."""

    def __init__(self) -> None:
        self._sheets = {sheet: _open_sheet(sheet) for sheet in (SUMMARY, DETAIL)}
        self._repeats = bytearray()
        self._overflow_row = 1

    def add(
        self, sheet: int, xml: bytes, merge_counts: bytes, overflow_lines: bytes
    ) -> None:
        """Append rows encoded by `encode_rows` to a sheet."""
        self._sheets[sheet].write(xml)
        self._repeats += merge_counts
        for line in io.BytesIO(overflow_lines):
            if OVERFLOW not in self._sheets:
                self._sheets[OVERFLOW] = _open_sheet(OVERFLOW)
            self._overflow_row += 1
            self._sheets[OVERFLOW].write(
                encode_row(self._overflow_row, [SHEETS[sheet].name, *json.loads(line)])
            )

    def close(self) -> bytes:
        """Finalize the workbook and return its bytes."""
        return b"".join(self._finish())

    def close_in_chunks(self, chunk_size: int) -> Iterator[bytes]:
        """Finalize the workbook and yield up to `chunk_size` bytes at a time, without loading it all into memory."""
        buffer = bytearray()
        for block in self._finish():
            buffer += block
            while len(buffer) > chunk_size:
                yield bytes(buffer[:chunk_size])
                del buffer[:chunk_size]
        yield bytes(buffer)

    def _finish(self) -> Iterator[bytes]:
        for sheet, writer in self._sheets.items():
            writer.write(b"</sheetData>")
            for ranges_xml in (
                encode_merged_ranges(self._repeats) if sheet == SUMMARY else ()
            ):
                writer.write(ranges_xml)
            writer.write(b"</worksheet>")
        return _zip(
            [
                *_build_static_members(len(self._sheets)),
                *(writer.close() for writer in self._sheets.values()),
            ]
        )


def sheet_member_path(sheet: int) -> str:
    return f"xl/worksheets/sheet{sheet}.xml"


def _open_sheet(sheet: int) -> MemberWriter:
    return MemberWriter(sheet_member_path(sheet), _encode_sheet_header(sheet))


@functools.cache
def _encode_sheet_header(sheet: int) -> bytes:
    columns = "".join(
        f'<col min="{column_no}" max="{column_no}" width="{width}" customWidth="1"/>'
        for column_no, width in enumerate(SHEETS[sheet].widths, start=1)
    )
    header = encode_row(1, SHEETS[sheet].headers, style=1)
    return (
        f'<worksheet xmlns="{_SPREADSHEET_NS}"><cols>{columns}</cols><sheetData>'.encode()
        + header
    )


@functools.cache
def _build_static_members(sheet_count: int) -> list[Member]:
    sheets = range(1, sheet_count + 1)
    parts = [
        *((sheet_member_path(sheet), "worksheet") for sheet in sheets),
        ("xl/styles.xml", "styles"),
    ]
    overrides = "".join(
        f'<Override PartName="/{name}" ContentType="{_CONTENT_TYPE_PREFIX}.{part_type}+xml"/>'
        for name, part_type in [("xl/workbook.xml", "sheet.main"), *parts]
    )
    sheets_xml = "".join(
        f'<sheet name="{SHEETS[sheet].name}" sheetId="{sheet}" r:id="rId{sheet}"/>'
        for sheet in sheets
    )
    documents = {
        "[Content_Types].xml": (
            f'<Types xmlns="{_PACKAGE_NS}/content-types"><Default Extension="xml" ContentType="application/xml"/>'
            f'<Default Extension="rels" ContentType="{_RELATIONSHIPS_CONTENT_TYPE}"/>{overrides}</Types>'
        ),
        "_rels/.rels": _build_relationships_xml(
            [("xl/workbook.xml", "officeDocument")]
        ),
        "xl/workbook.xml": f'<workbook xmlns="{_SPREADSHEET_NS}" xmlns:r="{_RELATIONSHIPS_NS}"><sheets>{sheets_xml}</sheets></workbook>',
        "xl/_rels/workbook.xml.rels": _build_relationships_xml(
            [(name.removeprefix("xl/"), part_type) for name, part_type in parts]
        ),
        "xl/styles.xml": _STYLES_XML,
    }
    members = (
        MemberWriter(name, xml.encode()).close() for name, xml in documents.items()
    )
    return [member._replace(deflated=list(member.deflated)) for member in members]


def _build_relationships_xml(targets: Sequence[tuple[str, str]]) -> str:
    relationships = "".join(
        f'<Relationship Id="rId{rel_id}" Type="{_RELATIONSHIPS_NS}/{rel_type}" Target="{target}"/>'
        for rel_id, (target, rel_type) in enumerate(targets, start=1)
    )
    return f'<Relationships xmlns="{_PACKAGE_NS}/relationships">{relationships}</Relationships>'


def _zip(members: Sequence[Member]) -> Iterator[bytes]:
    """Stream a ZIP of precompressed members. `zipfile` would recompress the static members for every workbook."""
    version = 20
    deflate_method = 8
    dos_epoch_date = 33
    offset, central_directory = 0, bytearray()
    for name, crc, size, deflated_size, deflated in members:
        header_fields = struct.pack(
            "<5H3L2H",
            version,
            0,
            deflate_method,
            0,
            dos_epoch_date,
            crc,
            deflated_size,
            size,
            len(name),
            0,
        )
        central_directory += (
            struct.pack("<4sH26s10xL", b"PK\x01\x02", version, header_fields, offset)
            + name.encode()
        )
        local_header = b"PK\x03\x04" + header_fields + name.encode()
        yield local_header
        yield from deflated
        offset += len(local_header) + deflated_size
    end_record = struct.pack(
        "<4s4x2H2L2x",
        b"PK\x05\x06",
        len(members),
        len(members),
        len(central_directory),
        offset,
    )
    yield b"".join([central_directory, end_record])
