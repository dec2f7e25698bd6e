"""Tests for payment runs that repair free-form dates and fees."""

import datetime as dt
import re
from collections import Counter
from decimal import Decimal

import pytest

from feewright.operators.ledger import parse_raw_visits
from feewright.operators.repair import MONTH_NAMES, recover_fees
from feewright.plans.payment_run import (
    RunOptions,
    pay_folder,
    pay_raw_visits,
    get_repair_log,
)
from feewright.queries.payment_runs import repaired_payment_run
from feewright.sources.archives import read_members
from feewright.sources.tables import read_raw_visits
from feewright.storage.table import Table
from tests.support.compare import assert_rows_equal
from tests.support.tables import RUN_DATE, create_df, make_visit
from tests.support.workbooks import build_ledger_workbook, parse_date


def reference_repaired_date(text):
    text = text.strip(" ").lower()
    months = [names[0] for names in MONTH_NAMES]
    if numeric_match := re.fullmatch(
        r"(\d\d?)([./])(\d\d?)\2((?:19|[2-9]\d)?\d\d)", text
    ):
        century = (
            ""
            if len(numeric_match[4]) == 4
            else "19" if numeric_match[4] >= "73" else "20"
        )
        return parse_date(
            f"{numeric_match[1]}/{numeric_match[3]}/{century}{numeric_match[4]}"
        )
    if textual_match := re.fullmatch(
        rf"(\d\d?) de ({'|'.join(months)}) de (\d{{4}})", text
    ):
        return parse_date(
            f"{textual_match[3]}-{months.index(textual_match[2]) + 1:02d}-{int(textual_match[1]):02d}"
        )
    return parse_date(f"{text}-01")


def test_repairs_supported_formats_and_quarantines_invalid_rows(spark, tmp_path):
    repairable_dates = {
        "27.12.2022": dt.date(2022, 12, 27),
        " 3.4.22 ": dt.date(2022, 3, 4),
        "13/04/73": dt.date(1973, 4, 13),
        "1/2/72": dt.date(2072, 1, 2),
        "2022-11": dt.date(2022, 11, 1),
        "3 de MARÇO de 2022": dt.date(2022, 3, 3),
    }
    invalid_dates = [
        "22-03-15",
        "3.4/2022",
        "31.02.2023",
        "1.1.1899",
        "2022-13",
        "3 de mar de 2022",
        "3 de march de 2022",
    ]
    rows = [
        make_visit(n, date_text=text, fee_text="1")
        for n, text in enumerate([*repairable_dates, *invalid_dates])
    ]
    rows += [
        make_visit(20, date_text="27.12.2022", fee_text="R$ 150,00"),
        make_visit(21, date_text="27.12.2022", fee_text="150 50"),
        make_visit(22, date_text="27.12.2022", fee_text="1", payee=None),
        make_visit(23, date_text="03/04/2023", fee_text="0.50"),
    ]
    raw_df = create_df(spark, "raw_visits", rows)
    output_dir = str(tmp_path)
    assert read_members(
        pay_raw_visits(raw_df, output_dir, RUN_DATE)
    ).first().amount_due == Decimal("0.50")
    for _ in range(2):
        archive = pay_raw_visits(raw_df, output_dir, RUN_DATE, RunOptions(repair=True))

    assert read_members(archive).first().amount_due == Decimal("156.50")
    assert_rows_equal(
        get_repair_log(spark, output_dir)
        .read()
        .select("date_text", "repaired", "performed_on"),
        [
            *((text, "date", day) for text, day in repairable_dates.items()),
            ("27.12.2022", "both", repairable_dates["27.12.2022"]),
        ],
    )
    assert_rows_equal(
        Table(spark, f"{output_dir}/quarantine").read().select("date_text", "reason"),
        [
            *((text, "bad_date") for text in invalid_dates),
            ("27.12.2022", "bad_fee"),
            ("27.12.2022", "no_payee"),
        ],
    )


@pytest.mark.parametrize(("repair", "due"), [(False, "150.00"), (True, "300.00")])
def test_workbook_is_repaired_only_when_repair_is_enabled(spark, tmp_path, repair, due):
    workbook = tmp_path / "ledger.xlsx"
    workbook.write_bytes(
        build_ledger_workbook(
            [
                make_visit(0),
                {**make_visit(1, date_text="27.12.2022"), "fee": "R$ 150,00"},
            ]
        )
    )
    archive = pay_folder(
        spark, str(workbook), str(tmp_path / "out"), RUN_DATE, RunOptions(repair=repair)
    )
    assert read_members(archive).first().amount_due == Decimal(due)


@pytest.mark.parametrize("data", ["medium_data", "awkward_data"])
def test_repaired_payment_run_matches_python_reference(spark, request, data):
    data_dir = request.getfixturevalue(data)
    raw_df = read_raw_visits(spark, data_dir).filter(
        "sent = 'NAO' AND confirmed = 'SIM' AND payee IS NOT NULL"
    )
    recovered_fees = dict(recover_fees(raw_df).select("row_id", "fee").collect())
    paid_rows = []
    due_by_payee = Counter()
    for row in parse_raw_visits(raw_df).collect():
        bad_date, bad_fee = (field in (row.reason or "") for field in ("date", "fee"))
        day = reference_repaired_date(row.date_text) if bad_date else row.performed_on
        fee = recovered_fees.get(row.row_id, row.fee)
        if day != "unreadable" and not (bad_fee and fee is None):
            repair_type = ["none", "date", "fee", "both"][bad_date + 2 * bad_fee]
            paid_rows.append(
                (row.row_id, row.payee, day and f"{day:%Y-%m}", fee, repair_type)
            )
            due_by_payee[row.payee] += (
                Decimal("0.00")
                if None in (row.site, row.study, row.service_type, day, fee)
                else fee
            )
    assert_rows_equal(
        repaired_payment_run(spark, data_dir),
        [(*row, due_by_payee[row[1]]) for row in paid_rows],
    )
