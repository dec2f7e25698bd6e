from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from feewright.limits import Limits
from feewright.operators.ledger import payable_visits
from feewright.operators.statements import compute_merged_cells
from feewright.plans.documents import write_statements
from feewright.session import session_settings
from feewright.sinks.cells import COLUMN_LETTERS, encode_rows, assign_sheet_rows
from feewright.sinks.xlsx import DETAIL, WorkbookWriter
from feewright.sources.cells import decode_sheets
from feewright.sources.statements import read_details, read_summaries
from feewright.sources.tables import read_ledger
from tests.support.compare import assert_matches_sql, load_query_sql
from tests.support.tables import (
    EDGE_CASE_TEXTS,
    RUN_DATE,
    create_df,
    make_visit,
    make_example_ledger,
    write_tables,
)
from tests.support.workbooks import NumericValue, read_workbook


def render_files(spark, output_dir, rows, limits=Limits()):
    write_statements(
        payable_visits(create_df(spark, "visit_ledger", rows)),
        str(output_dir),
        RUN_DATE,
        limits,
    )
    return {file.name: file.read_bytes() for file in Path(output_dir).iterdir()}


def test_statement_layout(spark, tmp_path):
    sheets = read_workbook(
        render_files(spark, tmp_path, make_example_ledger())[
            "Honorario_medico_Célia Rocha_2023-05-02.xlsx"
        ]
    )
    assert list(sheets) == ["Pagar", "O que está sendo pago"]
    summary, detail = sheets.values()

    assert [
        "|".join(row.get(letter, "") for letter in COLUMN_LETTERS)
        for row in summary.rows.values()
    ] == [
        "Medico|Centro|Estudo|Mes de Atendimento|Tipo_atendimento|Valor|Quantidade|Total|Visitas|Participantes",
        "Célia Rocha|Sul|EST-1|2023-03|Consulta|80.10|1|80.10|V1|P04",
        "|||||150.00|3|450.00|V2, V1, V1|P02, P01, P01",
        "|||2023-04|Consulta|150.00|1|150.00|V3|P02",
        "||||||Total a pagar:|680.10||",
    ]
    assert sorted(summary.merges) == ["A2:A4", "B2:B4", "C2:C4", "D2:D3", "E2:E3"]
    assert summary.widths == [50, 15, 20, 20, 50, 8, 20, 10]
    assert [
        letter
        for letter, value in summary.rows[2].items()
        if isinstance(value, NumericValue)
    ] == ["F", "G", "H"]
    assert isinstance(summary.rows[5]["H"], NumericValue)

    assert [
        "|".join(detail.rows[n].get(letter, "") for letter in COLUMN_LETTERS[:-1])
        for n in (1, 2)
    ] == [
        "|Medico|Centro|Estudo|Tipo_atendimento|Mes de Atendimento|PID|Visita_descricao|Valor",
        "1|Célia Rocha|Sul|EST-1|Consulta|2023-03|P02|V2|150.00",
    ]
    assert [detail.rows[n]["A"] for n in range(2, 7)] == ["1", "3", "4", "5", "6"]
    assert detail.widths == [50, 15, 20, 20, 35, 8, 20, 50]
    assert [
        letter
        for letter, value in detail.rows[2].items()
        if isinstance(value, NumericValue)
    ] == ["A", "I"]


def test_output_is_byte_identical_regardless_of_input_order(spark, tmp_path):
    rows = make_example_ledger()
    assert render_files(spark, tmp_path / "a", rows) == render_files(
        spark, tmp_path / "b", rows[::-1]
    )


def test_edge_case_text_round_trips_through_independent_reader(spark, tmp_path):
    (content,) = render_files(
        spark,
        tmp_path,
        [make_visit(n, visit_label=text) for n, text in enumerate(EDGE_CASE_TEXTS)],
    ).values()
    summary, detail = read_workbook(content).values()
    assert [row["H"] for row in detail.rows.values()][1:] == EDGE_CASE_TEXTS
    assert summary.rows[2]["I"] == ", ".join(EDGE_CASE_TEXTS)


def test_merged_ranges_match_compute_merged_cells(spark, small_data, tmp_path):
    visits_df = payable_visits(read_ledger(spark, small_data))
    write_statements(visits_df, str(tmp_path), RUN_DATE)
    workbooks = [
        tuple(read_workbook(file.read_bytes()).values()) for file in tmp_path.iterdir()
    ]
    assert {
        (sheets[1].rows[2]["B"], ref)
        for sheets in workbooks
        for ref in sheets[0].merges
    } == {
        (
            cell_range.payee,
            f"{cell_range.sheet_column}{cell_range.first_row}:{cell_range.sheet_column}{cell_range.last_row}",
        )
        for cell_range in compute_merged_cells(visits_df).collect()
    }


def test_text_overflows_only_when_cell_limit_is_exceeded(spark, tmp_path):
    labels = {"full": "x" * 32_767, "long": "x" * 32_768, "wide": "😀" * 16_384}
    files = render_files(
        spark,
        tmp_path,
        [
            make_visit(n, payee=name, visit_label=labels[name])
            for n, name in enumerate(labels)
        ],
    )
    for name, label in labels.items():
        _, detail, *overflow = read_workbook(
            files[f"Honorario_medico_{name}_2023-05-02.xlsx"]
        ).values()
        overflow_chunks = [
            row["D"]
            for sheet in overflow
            for row in sheet.rows.values()
            if (row["B"], row["C"]) == ("H", "2")
        ]
        assert bool(overflow) == (name != "full")
        assert detail.rows[2]["H"] + "".join(overflow_chunks) == label


@pytest.mark.parametrize(
    "limits",
    [Limits(cell_chars=16, sheet_rows=6), Limits(cell_chars=40, sheet_text_bytes=300)],
)
def test_oversized_content_is_split_and_round_trips(
    spark, awkward_data, tiny_slices, tmp_path, limits
):
    files_df = write_statements(
        payable_visits(read_ledger(spark, awkward_data)),
        str(tmp_path),
        RUN_DATE,
        limits,
    )
    assert_matches_sql(
        read_summaries(files_df), load_query_sql("rendered_summary"), awkward_data
    )
    assert_matches_sql(
        read_details(files_df), load_query_sql("rendered_detail"), awkward_data
    )

    assert list(tmp_path.glob("*Ana Souza*.parte2.xlsx"))
    for file in tmp_path.iterdir():
        sheets = list(read_workbook(file.read_bytes()).values())
        assert all(len(sheet.rows) <= limits.sheet_rows for sheet in sheets[:2])
        cells = (
            cell
            for sheet in sheets
            for n, row in sheet.rows.items()
            if n > 1
            for cell in list(row.values())[1:]
        )
        assert all(
            len(cell.encode("utf-16-le")) <= 2 * limits.cell_chars for cell in cells
        )


@pytest.mark.parametrize(
    ("fees", "workbooks"), [("11111", 1), ("11234", 1), ("12345", 2), ("111111", 2)]
)
def test_statement_is_split_only_when_sheet_limit_is_exceeded(
    spark, tmp_path, fees, workbooks
):
    rows = [make_visit(n, fee=fee) for n, fee in enumerate(fees)]
    assert (
        len(
            render_files(
                spark, tmp_path, rows, Limits(sheet_rows=6, sheet_text_bytes=400)
            )
        )
        == workbooks
    )


def test_rows_are_numbered_and_merged_across_arrow_batches(spark, tmp_path):
    rows = [
        make_visit(n, site=f"s{n // 9}", study=f"e{n // 3}", fee=f"{n}.00")
        for n in range(40)
    ]
    expected_files = render_files(spark, tmp_path / "whole", rows)
    with session_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "2"}):
        assert render_files(spark, tmp_path / "pieces", rows) == expected_files


def test_oversized_line_with_leading_null_labels_round_trips(
    spark, tiny_slices, tmp_path
):
    rows = [
        make_visit(n, visit_label=f"V{n}" if n > 150 else None, participant_id=None)
        for n in range(200)
    ]
    data_dir = write_tables(tmp_path, visit_ledger=rows)
    limits = Limits(sheet_text_bytes=200)
    files_df = write_statements(
        payable_visits(read_ledger(spark, data_dir)),
        str(tmp_path / "out"),
        RUN_DATE,
        limits,
    )
    assert_matches_sql(
        read_summaries(files_df), load_query_sql("rendered_summary"), data_dir
    )


@settings(deadline=None, database=None, derandomize=True)
@given(
    st.lists(st.none() | st.text() | st.text("_x0aF5 &<\r\x00😀"), min_size=1),
    st.integers(2, 12),
)
def test_arbitrary_text_round_trips_through_encoding(texts, cell_chars):
    constants = {"sheet": DETAIL, "is_sequel": False, "merges": False, "numbers": 0}
    columns = {name: [value] * len(texts) for name, value in constants.items()}
    columns["fixed_row"] = pa.nulls(len(texts), pa.int64())
    batch = pa.record_batch(
        columns | {letter: pa.array(texts, pa.string()) for letter in COLUMN_LETTERS}
    )
    workbook = WorkbookWriter()
    for row in encode_rows(
        next(assign_sheet_rows([batch], ["sheet"])), [], cell_chars
    ).to_pylist():
        workbook.add(DETAIL, *(text.encode() for text in row.values()))
    decoded = pa.Table.from_batches(decode_sheets([("file", workbook.close())], DETAIL))
    assert decoded["A"].to_pylist() == decoded["J"].to_pylist() == texts
