"""Minimal XLSX writer and reference reader for tests, implemented independently of the library."""

import datetime as dt
import io
import random
import re
import zipfile
from decimal import ROUND_HALF_UP, Decimal
from string import ascii_uppercase
from typing import NamedTuple
from xml.etree import ElementTree
from xml.sax.saxutils import escape

from feewright.conventions import PAYEE_HEADERS, PAYEE_SHEET, VISIT_HEADERS, VISIT_SHEET
from tests.support.tables import make_visit

SPREADSHEET_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
RELATIONSHIPS_NS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"


class RawCell(str):
    """Raw cell XML, inserted verbatim after the cell reference attribute."""


class NumericValue(str):
    """The raw text of a numeric cell."""


class Sheet(NamedTuple):
    rows: dict
    widths: list
    merges: list


def build_sheet_xml(rows):
    def build_cell_xml(address, value):
        if isinstance(value, RawCell):
            return f'<c r="{address}"{value}</c>'
        if isinstance(value, str):
            return f'<c r="{address}" t="inlineStr"><is><t xml:space="preserve">{escape(value)}</t></is></c>'
        return "" if value is None else f'<c r="{address}"><v>{value}</v></c>'

    return "".join(
        f'<row r="{n}">{"".join(build_cell_xml(f"{letter}{n}", value) for letter, value in zip(ascii_uppercase, row))}</row>'
        for n, row in enumerate(rows, start=1)
    )


def build_workbook(sheets, shared="", is_1904=False):
    """Build XLSX bytes from a mapping of sheet name to row XML."""

    def build_relationships_xml(targets):
        items = (
            f'<Relationship Id="r{n}" Type="{RELATIONSHIPS_NS}/{k}" Target="{t}"/>'
            for n, (t, k) in enumerate(targets)
        )
        return f"<Relationships>{''.join(items)}</Relationships>"

    sheets_xml = "".join(
        f'<sheet name="{name}" r:id="r{n}"/>' for n, name in enumerate(sheets)
    )
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        archive.writestr(
            "_rels/.rels",
            build_relationships_xml([("xl/workbook.xml", "officeDocument")]),
        )
        archive.writestr(
            "xl/workbook.xml",
            f'<workbook xmlns="{SPREADSHEET_NS}" xmlns:r="{RELATIONSHIPS_NS}"><workbookPr date1904="{is_1904:d}"/>'
            f"<sheets>{sheets_xml}</sheets></workbook>",
        )
        targets = [
            (f"/xl/tab{n}.xml" if n % 2 else f"tab{n}.xml", "worksheet")
            for n in range(len(sheets))
        ]
        archive.writestr(
            "xl/_rels/workbook.xml.rels",
            build_relationships_xml([*targets, ("sharedStrings.xml", "sharedStrings")]),
        )
        archive.writestr(
            "xl/sharedStrings.xml", f'<sst xmlns="{SPREADSHEET_NS}">{shared}</sst>'
        )
        for n, xml in enumerate(sheets.values()):
            archive.writestr(
                f"xl/tab{n}.xml",
                f'<worksheet xmlns="{SPREADSHEET_NS}"><sheetData>{xml}</sheetData></worksheet>',
            )
    return buffer.getvalue()


def build_ledger_workbook(visits=(), payees=(), **options):
    """Build a valid ledger workbook. A visit's `date_text`, if present, overrides its `performed_on` date."""
    visit_rows = [
        {"date_text": row["performed_on"] and str(row["performed_on"]), **row}
        for row in visits
    ]
    cells = [[row[name] for name in VISIT_HEADERS.values()] for row in visit_rows]
    sheets = {
        VISIT_SHEET: build_sheet_xml([VISIT_HEADERS, *cells]),
        PAYEE_SHEET: build_sheet_xml([PAYEE_HEADERS, *payees]),
    }
    return build_workbook(sheets, **options)


def make_upload(workbook_id, content, path=None):
    path = path or f"site/{workbook_id}.xlsx"
    return {
        "workbook_id": workbook_id,
        "path": path,
        "uploaded_at": dt.datetime(2023, 5, 1),
        "content": content,
    }


def generate_edge_case_uploads(seed=11):
    """Generate synthetic uploads with nulls, duplicates, invalid rows and corrupt files; about half share one path."""
    rng = random.Random(seed)

    def make_random_visit():
        choices = {
            "payee": ["Ana", "ana ", "A/B%", "😀", "Novo"] * 4 + [None],
            "site": ["Norte", "NA", "Norte", None],
            "date_text": [44986, 44986.5, "2023-03-01", " 13/4/2023", "4/13/2023"] * 4
            + [None, "soon"],
            "participant_id": ["P01", 7, "007", ""],
            "fee": [150, 150, 80.10000000000001, -20, 0, "150,00", None],
            "sent": ["NAO", "NAO", "NAO", "SIM", "NÃO"],
        }
        return make_visit(0) | {
            name: rng.choice(values) for name, values in choices.items()
        }

    visit_pool = [make_random_visit() for _ in range(40)]
    uploads = []
    for workbook_id in rng.sample(range(-100, 100), 90):
        payees = [
            [
                rng.choice(["Ana", "😀", "Novo", None]),
                rng.choice([191, "00191", None]),
                "Clínica A",
            ]
        ]
        content = build_ledger_workbook(
            rng.choices(visit_pool, k=rng.randrange(12)),
            payees,
            is_1904=rng.random() < 0.2,
        )
        path = rng.choice(["hot.xlsx", f"site/{rng.randrange(30)}.xlsx"])
        uploads.append(
            make_upload(
                workbook_id, content[:-9] if rng.random() < 0.15 else content, path
            )
        )
    return uploads


def read_workbook(content):
    """Parse XLSX bytes into sheets keyed by name, with cells indexed by row number and column letter."""
    archive = zipfile.ZipFile(io.BytesIO(content))

    def find_elements(part_name, tag):
        return ElementTree.fromstring(archive.read(part_name)).findall(f".//{{*}}{tag}")

    def unescape(text):
        return re.sub("_x([0-9A-Fa-f]{4})_", lambda match: chr(int(match[1], 16)), text)

    def extract_text(element):
        return unescape("".join(node.text or "" for node in element.findall(".//{*}t")))

    def parse_cell(cell):
        cell_type = cell.get("t")
        raw_value = cell.findtext("{*}v")
        if cell_type == "inlineStr":
            return extract_text(cell)
        if cell_type == "e" or raw_value is None:
            return None
        return (
            shared[int(raw_value)]
            if cell_type == "s"
            else unescape(raw_value) if cell_type else NumericValue(raw_value)
        )

    has_shared_strings = "xl/sharedStrings.xml" in archive.namelist()
    shared = (
        [extract_text(item) for item in find_elements("xl/sharedStrings.xml", "si")]
        if has_shared_strings
        else []
    )
    targets = {
        rel.get("Id"): rel.get("Target")
        for rel in find_elements("xl/_rels/workbook.xml.rels", "Relationship")
    }
    sheets = {}
    for sheet_element in find_elements("xl/workbook.xml", "sheet"):
        part_name = "xl/" + targets[
            sheet_element.get(f"{{{RELATIONSHIPS_NS}}}id")
        ].removeprefix("/xl/")
        sheets[sheet_element.get("name")] = Sheet(
            {
                int(row.get("r")): {
                    re.sub(r"\d", "", c.get("r")): parse_cell(c) for c in row
                }
                for row in find_elements(part_name, "row")
            },
            [float(column.get("width")) for column in find_elements(part_name, "col")],
            [merge.get("ref") for merge in find_elements(part_name, "mergeCell")],
        )
    return sheets


def read_upload(file):
    """Return the upload with its validation status and its parsed visit and payee rows."""
    result = {**file, "first_missing": None, "visits": [], "payees": []}
    filename = file["path"].split("/")[-1]
    if filename.startswith("~$") or not filename.lower().endswith(".xlsx"):
        return {**result, "status": "skipped"}
    try:
        sheets = read_workbook(file["content"])
    except (zipfile.BadZipFile, ElementTree.ParseError):
        return {**result, "status": "unreadable"}

    required = {VISIT_SHEET: VISIT_HEADERS, PAYEE_SHEET: PAYEE_HEADERS}
    if missing := [sheet for sheet in required if sheet not in sheets]:
        return {**result, "status": "missing_sheet", "first_missing": missing[0]}
    column_letters = {
        sheet: {
            text: letter
            for letter, text in reversed(sheets[sheet].rows.get(1, {}).items())
        }
        for sheet in required
    }
    if missing := [
        header
        for sheet in required
        for header in required[sheet]
        if header not in column_letters[sheet]
    ]:
        return {**result, "status": "missing_column", "first_missing": missing[0]}

    for sheet, key in ((VISIT_SHEET, "visits"), (PAYEE_SHEET, "payees")):
        for row_number, cells in sheets[sheet].rows.items():
            row = {
                column: cells.get(column_letters[sheet][header]) or None
                for header, column in required[sheet].items()
            }
            if row_number > 1 and any(row.values()):
                result[key].append(
                    {
                        "workbook_id": file["workbook_id"],
                        "row_no": row_number - 2,
                        **row,
                    }
                )
    is_1904 = b'date1904="1"' in zipfile.ZipFile(io.BytesIO(file["content"])).read(
        "xl/workbook.xml"
    )
    for row in result["visits"]:
        if (
            isinstance(row["date_text"], NumericValue)
            and 61 <= float(row["date_text"]) < 2_900_000
        ):
            epoch = dt.date(1904, 1, 1) if is_1904 else dt.date(1899, 12, 30)
            row["date_text"] = str(
                epoch + dt.timedelta(days=int(float(row["date_text"])))
            )
        is_number = (
            isinstance(row["fee"], NumericValue) and abs(Decimal(row["fee"])) < 10**16
        )
        row["fee"] = (
            Decimal(row["fee"]).quantize(Decimal("0.01"), ROUND_HALF_UP) + 0
            if is_number
            else None
        )
    return {**result, "status": "ok"}


def parse_date(text):
    """Parse a date string. Return None if it is blank, or "unreadable" if no format matches."""
    text = (text or "").strip(" ")
    for date_format in (
        "%Y-%m-%d",
        "%Y-%m-%d %H:%M:%S",
        "%Y-%m-%dT%H:%M:%S",
        "%m/%d/%Y",
        "%d/%m/%Y",
    ):
        try:
            return dt.datetime.strptime(text, date_format).date()
        except ValueError:
            continue
    return "unreadable" if text else None
