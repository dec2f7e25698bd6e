"""Tests for workbook ingestion. The corrupt files used here are synthetic."""

from decimal import Decimal

import pytest

from feewright.conventions import PAYEE_HEADERS, PAYEE_SHEET, VISIT_HEADERS, VISIT_SHEET
from feewright.plans.ingest import (
    RawVisitLanding,
    WorkbookLanding,
    ingest_visits,
    validate_uploads,
)
from feewright.plans.registry_upkeep import StoredRegistry
from feewright.sources.uploads import (
    export_folder,
    read_current_visits,
    read_folder,
    read_payees,
    read_visits,
)
from feewright.storage.table import Table
from tests.support.compare import assert_rows_equal
from tests.support.faults import stopped_before_commit
from tests.support.tables import create_df, make_visit
from tests.support.workbooks import (
    RawCell,
    build_workbook,
    build_ledger_workbook,
    build_sheet_xml,
    make_upload,
)

VISITS = build_sheet_xml([VISIT_HEADERS])
PAYEES = build_sheet_xml([PAYEE_HEADERS])


def create_uploads_df(spark, *uploads):
    return create_df(spark, "ledger_workbooks", list(uploads))


def test_validation_assigns_status_for_each_error_type(spark, tmp_path):
    valid_workbook = build_ledger_workbook([make_visit(0)])
    cases = [
        ("a/x.xlsx", valid_workbook, "ok", None, False),
        ("a/x.xlsx", build_ledger_workbook(), "ok", None, True),
        ("a/x.xlsx", valid_workbook[:-30], "unreadable", None, False),
        ("~$a/X.XLSX", valid_workbook, "ok", None, True),
        ("a/~$x.xlsx", valid_workbook, "skipped", None, False),
        ("a/x.xlsx.txt", valid_workbook, "skipped", None, False),
        (
            "b.xlsx",
            valid_workbook.replace(b"Norte", b"Morte"),
            "unreadable",
            None,
            False,
        ),
        (
            "c.xlsx",
            build_workbook({VISIT_SHEET: VISITS + " " * 9_000 + "<row>"}),
            "unreadable",
            None,
            False,
        ),
        ("d.xlsx", build_workbook({"Plan1": ""}), "missing_sheet", VISIT_SHEET, False),
        (
            "e.xlsx",
            build_workbook({VISIT_SHEET: ""}),
            "missing_sheet",
            PAYEE_SHEET,
            False,
        ),
        (
            "f.xlsx",
            build_workbook({VISIT_SHEET: VISITS, PAYEE_SHEET: ""}),
            "missing_column",
            "Medico",
            False,
        ),
    ]
    for headers, missing_column in [
        (VISITS.replace("PID", "PID "), "PID"),
        (build_sheet_xml([[], VISIT_HEADERS]), "Medico"),
    ]:
        content = build_workbook({VISIT_SHEET: headers, PAYEE_SHEET: ""})
        cases.append(("g.xlsx", content, "missing_column", missing_column, False))
    uploads_df = create_uploads_df(
        spark,
        *(make_upload(n, content, path) for n, (path, content, *_) in enumerate(cases)),
    )

    validation_df = validate_uploads(uploads_df, str(tmp_path)).select(
        "workbook_id", "status", "first_missing", "is_current"
    )
    assert_rows_equal(validation_df, [(n, *case[2:]) for n, case in enumerate(cases)])
    assert_rows_equal(
        read_visits(uploads_df).files.select("workbook_id", "status"),
        [(n, c[2]) for n, c in enumerate(cases)],
    )
    assert Table(spark, str(tmp_path / "rejected")).read().count() == len(cases) - 3


def test_parses_each_cell_type(spark):
    shared_strings = "<si><t>plain</t></si><si><r><t>ri</t></r><r><rPr><b/></rPr><t>ch</t></r><rPh><t>x</t></rPh></si><si/>"
    cases = {
        ' t="s"><v>0</v>': "plain",
        ' t="s"><v>1</v>': "rich",
        ' t="s"><v>2</v>': None,
        ' t="str"><f>A1</f><v>a_x000D_b_x005F_x0041_</v>': "a\rb_x0041_",
        ' t="inlineStr"><is><t>_xD83D__xDE00_ &amp; NA </t></is>': "😀 & NA ",
        ' t="e"><v>#N/A</v>': None,
        "><f>1+1</f><v>2</v>": "2",
        "><f>1+1</f>": None,
        "><v>1.5E+3</v>": "1.5E+3",
    }
    content = build_ledger_workbook(
        payees=[["name", RawCell(cell)] for cell in cases], shared=shared_strings
    )
    payees_df = read_payees(create_uploads_df(spark, make_upload(1, content))).rows
    assert_rows_equal(
        payees_df.select("row_no", "person_tax_id"), enumerate(cases.values())
    )


def test_handles_reordered_columns_and_missing_cell_references(spark):
    headers = ["x", "CNPJ", "Medico", "CPF", "Nome_CNPJ", "Medico"]
    sheet_xml = build_sheet_xml(
        [headers, ["only extra"], [1, 2, "Ana", None, "", "no"]]
    )
    sheet_xml += "<row><c/><c><v>7</v></c></row>"
    sheet_xml += (
        '<row r="9"><c r="D9"><v>8</v></c><c><v>9</v></c><c r="AA9"><v>1</v></c></row>'
    )
    content = build_workbook({"notes": "", PAYEE_SHEET: sheet_xml, VISIT_SHEET: VISITS})
    assert_rows_equal(
        read_payees(create_uploads_df(spark, make_upload(1, content))).rows.drop(
            "workbook_id"
        ),
        [
            (1, "Ana", None, None, "2"),
            (2, None, None, None, "7"),
            (7, None, "8", "9", None),
        ],
    )


def test_parses_serial_dates_in_1900_and_1904_systems(spark):
    cases = {
        "44986.99999999999999": ("2023-03-01", "2027-03-02"),
        "4.4986E4": ("2023-03-01", "2027-03-02"),
        "0": ("0", "1904-01-01"),
        "59": ("1900-02-28", "1904-02-29"),
        "60": ("60", "1904-03-01"),
        "61": ("1900-03-01", "1904-03-02"),
        "-0.5": ("-0.5", "-0.5"),
        "2958465": ("9999-12-31", "2958465"),
        "1E+300": ("1E+300", "1E+300"),
    }
    visits = [make_visit(0, date_text=RawCell(f"><v>{serial}</v>")) for serial in cases]
    uploads_df = create_uploads_df(
        spark,
        *(
            make_upload(is_1904, build_ledger_workbook(visits, is_1904=is_1904))
            for is_1904 in (0, 1)
        ),
    )
    assert_rows_equal(
        read_visits(uploads_df).rows.select("workbook_id", "row_no", "date_text"),
        [
            (is_1904, n, texts[is_1904])
            for n, texts in enumerate(cases.values())
            for is_1904 in (0, 1)
        ],
    )


def test_rounds_fees_to_cents_and_reports_invalid_fees(spark, tmp_path):
    cases = {
        80.10000000000001: "80.10",
        99.995: "100.00",
        -0.005: "-0.01",
        1e-14: "0.00",
        1e16: None,
        "150": None,
    }
    content = build_ledger_workbook([{**make_visit(0), "fee": cell} for cell in cases])
    input_dir = export_folder(
        create_uploads_df(spark, make_upload(7, content, "../../any:name*.xlsx")),
        str(tmp_path / "in"),
    )
    visits_df = ingest_visits(spark, input_dir, str(tmp_path / "out"))
    assert_rows_equal(
        visits_df.select("row_no", "fee"),
        enumerate(fee and Decimal(fee) for fee in cases.values()),
    )
    assert_rows_equal(
        Table(spark, str(tmp_path / "out/unread_fees")).read(),
        [(7, 4, "1e+16"), (7, 5, "150")],
    )


def test_reads_sheet_larger_than_one_block(spark):
    content = build_ledger_workbook(
        [make_visit(0, participant_id=f"P{n}") for n in range(4_500)]
    )
    visits_df = read_visits(create_uploads_df(spark, make_upload(1, content))).rows
    assert_rows_equal(
        visits_df.select("row_no", "participant_id"),
        [(n, f"P{n}") for n in range(4_500)],
    )


def test_missing_folder_raises_file_not_found(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        read_folder(spark, str(tmp_path / "mistyped"))


def test_landing_handles_interrupted_load_late_versions_and_duplicates(spark, tmp_path):
    def make_version(workbook_id, path, row_count):
        return make_upload(
            workbook_id, build_ledger_workbook([make_visit(0)] * row_count), path
        )

    landing = WorkbookLanding(spark, str(tmp_path))
    landing.load(
        create_uploads_df(
            spark, make_version(5, "a.xlsx", 2), make_version(2, "b.xlsx", 3)
        )
    )
    versions = [
        make_version(1, "a.xlsx", 9),
        make_version(2, "b.xlsx", 3),
        make_version(6, "b.xlsx", 0),
    ]
    second_batch_df = create_uploads_df(spark, *versions, make_upload(7, b"", "a.xlsx"))
    with stopped_before_commit("log"):
        landing.load(second_batch_df)
    landing.load(second_batch_df)
    assert_rows_equal(
        landing.summary(),
        [
            ("a.xlsx", 5, 2, 2, 2, Decimal("300.00")),
            ("b.xlsx", 6, 2, 0, 0, Decimal("0.00")),
        ],
    )
    assert (landing.visits.read().count(), landing.log.read().count()) == (2, 5)


def test_workbook_id_is_stable_when_other_files_are_added_or_changed(spark, tmp_path):
    (input_dir := tmp_path / "in").mkdir()
    landing = WorkbookLanding(spark, str(tmp_path / "out"))
    for batch in ({"b.xlsx": 1, "c.xlsx": 2}, {"a.xlsx": 3, "c.xlsx": 4}):
        for file_name, row_count in batch.items():
            (input_dir / file_name).write_bytes(
                build_ledger_workbook([make_visit(0)] * row_count)
            )
        landing.load(read_folder(spark, str(input_dir)))
    assert_rows_equal(
        landing.summary().select("path", "workbook_id", "versions", "row_count"),
        [("a.xlsx", 3, 1, 3), ("b.xlsx", 1, 1, 1), ("c.xlsx", 4, 2, 4)],
    )


def test_skips_rows_from_superseded_versions(spark):
    versions = [
        make_upload(n, build_ledger_workbook([make_visit(0)] * n), "a.xlsx")
        for n in (1, 2)
    ]
    parsed = read_current_visits(
        create_uploads_df(spark, *versions, make_upload(3, b"", "a.xlsx"))
    )
    stored_df = spark.read.parquet(*parsed.rows.inputFiles()).filter(
        "row_no IS NOT NULL"
    )
    assert_rows_equal(stored_df.select("workbook_id", "row_no"), [(2, 0), (2, 1)])
    assert_rows_equal(
        parsed.files.select("workbook_id", "status"),
        [(1, "ok"), (2, "ok"), (3, "unreadable")],
    )


def test_reloading_rows_does_not_create_duplicates(spark, tmp_path):
    def create_raw_visits_df(*fees):
        rows = [
            make_visit(n, date_text="2023-03-01", fee_text=fee)
            for n, fee in enumerate(fees)
        ]
        return create_df(spark, "raw_visits", rows)

    landing = RawVisitLanding(spark, str(tmp_path))
    landing.load(create_raw_visits_df("1", "2", "3,00", "4,00"))
    landing.load(create_raw_visits_df("1", "2,00", "3", "4,00"))
    assert_rows_equal(
        landing.destinations().select("row_id", "destination"),
        enumerate(["ledger", "quarantine"] * 2),
    )


def test_older_workbook_does_not_overwrite_newer_registry_update(spark, tmp_path):
    registry_df = create_df(
        spark,
        "doctor_registry",
        [{"registry_row": 1, "payee": "Ana", "company_name": "First"}],
    )
    stored_registry = StoredRegistry(spark, str(tmp_path))
    for workbook_id, company in [(9, None), (3, "Second")]:
        stored_registry.start(registry_df)
        stored_registry.update(
            create_uploads_df(
                spark,
                make_upload(
                    workbook_id, build_ledger_workbook(payees=[["Ana", None, company]])
                ),
            )
        )
    assert_rows_equal(
        stored_registry.compare(registry_df), [("Ana", None, None, None, 9, "updated")]
    )
