import math
import random
from collections import Counter
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from feewright.cli import get_all_queries
from feewright.operators import statements
from feewright.operators.ledger import payable_visits
from feewright.operators.mailing import assign_mail_batches
from feewright.plans.documents import write_site_notices
from feewright.queries import statements as queries
from feewright.session import session_settings
from feewright.sinks.files import LONG_NAMES_FOLDER
from feewright.storage.table import Table
from tests.support.compare import assert_rows_equal, get_query_plan
from tests.support.tables import RUN_DATE, create_df, make_visit, make_example_ledger


@pytest.fixture
def ledger(spark):
    return create_df(spark, "visit_ledger", make_example_ledger())


def test_flags_must_match_exactly(ledger):
    assert {row.row_id for row in payable_visits(ledger).collect()} == {
        1,
        2,
        3,
        4,
        5,
        6,
        7,
        11,
        12,
    }
    assert {row.row_id for row in payable_visits(ledger, False).collect()} == {
        1,
        2,
        3,
        4,
        5,
        6,
        7,
        8,
        11,
        12,
    }


def test_lines_preserve_duplicates_and_ledger_order(ledger):
    lines_df = statements.build_numbered_statement_lines(payable_visits(ledger))
    assert_rows_equal(
        lines_df.select(
            "payee",
            "line_no",
            "service_month",
            "quantity",
            "total",
            "visits",
            "participants",
        ),
        [
            ("Célia Rocha", 1, "2023-03", 1, Decimal("80.10"), "V1", "P04"),
            (
                "Célia Rocha",
                2,
                "2023-03",
                3,
                Decimal("450.00"),
                "V2, V1, V1",
                "P02, P01, P01",
            ),
            ("Célia Rocha", 3, "2023-04", 1, Decimal("150.00"), "V3", "P02"),
            ("Bruno Lima", 1, "2023-03", 1, Decimal("150.00"), "V1", "P03"),
            ("Ana Souza", 1, "2022-03", 1, Decimal("320.55"), "V1", "P01"),
        ],
    )


def test_rows_with_null_grouping_key_are_listed_but_not_paid(ledger):
    assert_rows_equal(
        statements.compute_payee_totals(payable_visits(ledger)),
        [
            ("Célia Rocha", 1, 1, 5, 5, Decimal("680.10")),
            ("Bruno Lima", 2, 2, 2, 1, Decimal("150.00")),
            ("Ana Souza", 3, 11, 1, 1, Decimal("320.55")),
            ("Davi Melo", 4, 12, 1, 0, Decimal("0.00")),
        ],
    )


def test_footer_positions_in_current_and_original_layouts(ledger):
    footers_df = statements.build_summary_layout(payable_visits(ledger)).filter(
        "row_kind = 'footer'"
    )
    assert_rows_equal(
        footers_df.select("sheet_row", "original_row"),
        [(5, 11), (3, 11), (3, 11), (2, 11)],
    )


def test_totals_are_exact_beyond_fee_decimal_precision(spark):
    fees = ["0.10"] * 3 + ["9999999999999999.99"] * 20
    ledger_df = create_df(
        spark, "visit_ledger", [make_visit(n, fee=fee) for n, fee in enumerate(fees)]
    )
    totals_df = statements.build_statement_lines(payable_visits(ledger_df)).select(
        "total"
    )
    assert_rows_equal(
        totals_df, [(Decimal("0.30"),), (Decimal("199999999999999999.80"),)]
    )


def test_file_names_escape_only_unsafe_characters(spark):
    escaped_names = {
        "A/B": "A%2FB",
        "A%2FB": "A%252FB",
        "a\\\n\x7f": "a%5C%0A%7F",
        "É + ü": "É + ü",
        "é + Ü": "é + Ü",
    }
    ledger_df = create_df(
        spark,
        "visit_ledger",
        [make_visit(n, payee=payee) for n, payee in enumerate(escaped_names)],
    )
    assert_rows_equal(
        statements.build_file_names(payable_visits(ledger_df), RUN_DATE),
        [
            (payee, f"Honorario_medico_{name}_2023-05-02.xlsx", "+" in payee)
            for payee, name in escaped_names.items()
        ],
    )


def test_writes_one_notice_per_site_with_edge_case_names(spark, tmp_path):
    sites = ["../up", "é" * 300, "é" * 301, ""]
    ledger_df = create_df(
        spark,
        "visit_ledger",
        [make_visit(n, site=site, fee=f"{n}.50") for n, site in enumerate(sites)],
    )
    notices = write_site_notices(payable_visits(ledger_df), str(tmp_path)).collect()
    assert sorted(file.read_text("utf-8") for file in tmp_path.glob("*.txt")) == sorted(
        row.notice for row in notices
    )
    assert len(notices) == len(sites)
    long_names = Table(spark, str(tmp_path / LONG_NAMES_FOLDER)).read().collect()
    assert {
        name: Path(location.removeprefix("file:")).read_text("utf-8")
        for name, location in long_names
    } == {
        f"Texto_para_email_{row.site}.txt": row.notice
        for row in notices
        if len(row.site) >= 300
    }


def test_five_digit_year_is_grouped_separately(spark):
    ledger_df = create_df(
        spark, "visit_ledger", [make_visit(22), make_visit(2022), make_visit(20223)]
    )
    visits_df = payable_visits(
        ledger_df.withColumn("performed_on", F.expr("make_date(int(row_id), 3, 1)"))
    )
    assert_rows_equal(
        statements.build_statement_lines(visits_df).select("service_month"),
        [("0022-03",), ("2022-03",), ("20223-03",)],
    )


@pytest.mark.parametrize("name", ["statement_detail", "participant_cost_timeline"])
def test_skew_handling_scans_ledger_once(
    spark, awkward_data, tiny_slices, capsys, name
):
    with session_settings(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
        plan = get_query_plan(get_all_queries()[name](spark, awkward_data), capsys)
    assert "_slice" in plan and plan.count("visit_ledger.parquet") == 1


def test_statement_lines_use_one_shuffle_with_predicate_pushdown_and_column_pruning(
    spark, small_data, capsys
):
    with session_settings(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
        plan = get_query_plan(queries.statement_lines(spark, small_data), capsys)
    assert plan.count("Exchange") == 1
    assert "EqualNullSafe(sent,NAO)" in plan and "EqualNullSafe(confirmed,SIM)" in plan
    assert "note" not in plan and "Python" not in plan and "Arrow" not in plan


@pytest.mark.parametrize("largest", [3, 10, 30])
def test_mail_batch_size_and_count_are_bounded(spark, tiny_slices, largest):
    sizes = random.Random(largest).choices(range(1, largest + 1), k=150)
    visits_df = spark.createDataFrame(
        [(f"p{n}",) for n, size in enumerate(sizes) for _ in range(size)],
        "payee string",
    )
    assignments = assign_mail_batches(visits_df, max_rows=20).collect()

    payees_per_batch = Counter(row.batch_id for row in assignments)
    rows_per_batch = Counter()
    for row in assignments:
        assert row.detail_rows == sizes[int(row.payee[1:])] and row.oversize == (
            row.detail_rows > 20
        )
        if row.oversize:
            assert payees_per_batch[row.batch_id] == 1
        else:
            rows_per_batch[row.batch_id] += row.detail_rows
    assert len(assignments) == len(sizes) and max(rows_per_batch.values()) <= 20
    assert len(rows_per_batch) <= math.ceil(rows_per_batch.total() / 10)
