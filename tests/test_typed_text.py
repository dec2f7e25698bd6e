import datetime as dt

import pytest

from feewright.operators.ledger import parse_dates
from feewright.operators.repair import recover_dates, recover_fees
from feewright.queries.uploads import free_form_date_recovery, free_form_fee_recovery
from tests.support.compare import assert_matches_sql, assert_rows_equal, load_query_sql
from tests.support.tables import RUN_DATE, create_df, read_table_rows, make_visit
from tests.support.workbooks import parse_date


def create_raw_visits_df(spark, date_texts):
    return create_df(
        spark,
        "raw_visits",
        [
            make_visit(n, date_text=text, fee_text="10")
            for n, text in enumerate(date_texts)
        ],
    )


@pytest.mark.parametrize(
    ("day_first", "ambiguous"), [(False, "2023-03-04"), (True, "2023-04-03")]
)
def test_day_first_only_affects_ambiguous_dates(spark, day_first, ambiguous):
    parsed_df = parse_dates(
        create_raw_visits_df(
            spark, ["03/04/2023", "13/04/2023", "4/13/2023", " ", None]
        ),
        day_first,
        strict=True,
    )
    expected = [ambiguous, "2023-04-13", "2023-04-13", None, None]
    assert_rows_equal(
        parsed_df.selectExpr("row_id", "string(performed_on)"), enumerate(expected)
    )


@pytest.mark.parametrize("column", ["reading", "performed_on"])
def test_strict_parsing_error_includes_row_id(spark, column):
    with pytest.raises(Exception, match="row 1 has the unreadable date '31/02/2023'"):
        parse_dates(
            create_raw_visits_df(spark, ["2023-02-28", "31/02/2023"]), strict=True
        ).select(column).collect()


def test_custom_formats_are_tried_last(spark):
    parsed_df = parse_dates(
        create_raw_visits_df(spark, ["03.04.2023", "03/04/2023", "31.02.2023"]),
        formats=["dd.MM.yyyy", "dd/MM/yyyy"],
    )
    expected = [
        ("custom", "2023-04-03"),
        ("month_first", "2023-03-04"),
        ("unreadable", None),
    ]
    assert_rows_equal(parsed_df.selectExpr("reading", "string(performed_on)"), expected)


def test_recovers_free_form_dates(spark):
    cases = {
        "12 de julho de 2021": ("day_month_name", "2021-07-12", True),
        "Terça-feira, 1º de MARÇO de 2022 às 14h30": (
            "day_month_name",
            "2022-03-01",
            True,
        ),
        "05-fev-22": ("day_month_name", "2022-02-05", True),
        "3dez2022": ("day_month_name", "2022-12-03", True),
        "March 3rd, 2023": ("month_name_day", "2023-03-03", True),
        "27.12.2022": ("day_first", "2022-12-27", True),
        "02/07/21": ("day_first", "2021-07-02", False),
        "25032022": ("day_first", "2022-03-25", True),
        "06.04.2023": ("day_first", "2023-04-06", True),
        "12.31.2022": ("month_first", "2022-12-31", True),
        "2022/3/4 10:15": ("year_first", "2022-03-04", True),
        "2022-03-04T10:15:00.5Z": ("year_first", "2022-03-04", True),
        "20220304": ("year_first", "2022-03-04", True),
        "44986": ("day_number", "2023-03-01", True),
        "2022-11": ("month_only", None, True),
        "abril de 2023": ("month_only", None, True),
    }
    unrecoverable_texts = [
        "a confirmar",
        "-",
        "31/02/2023",
        "00/00/0000",
        "1.1.2099",
        "7",
    ]
    cases |= dict.fromkeys(unrecoverable_texts, ("unrecovered", None, False))
    recovered_df = recover_dates(
        create_raw_visits_df(spark, [*cases, "2023-01-01", ""]), RUN_DATE
    )
    actual_df = recovered_df.selectExpr(
        "date_text", "method", "string(performed_on)", "can_be_paid"
    )
    assert_rows_equal(
        actual_df, [(text, *expected) for text, expected in cases.items()]
    )


def test_ambiguous_year_position_returns_both_candidate_dates(spark):
    recovered_df = recover_dates(
        create_raw_visits_df(spark, ["22-03-15", "22-03-31"]), RUN_DATE
    )
    assert_rows_equal(
        recovered_df.selectExpr(
            "string(performed_on)", "string(other_reading)", "can_be_paid"
        ),
        [("2015-03-22", "2022-03-15", False), ("2022-03-31", None, True)],
    )


def test_row_needing_date_and_fee_recovery_is_payable(spark):
    raw_df = create_df(
        spark,
        "raw_visits",
        [make_visit(1, date_text="27.12.2022", fee_text="R$ 150,00")],
    )
    assert (
        recover_dates(raw_df, RUN_DATE).first().can_be_paid
        and recover_fees(raw_df).first().can_be_paid
    )


def test_infers_day_month_order_from_unambiguous_dates_in_same_format(spark):
    unambiguous_texts = [
        text for day in range(13, 23) for text in (f"{day}.01.2022", f"01-{day}-2022")
    ]
    recovered_df = recover_dates(
        create_raw_visits_df(
            spark, ["3.4.2022", "03-04-2022", "03/04/22", *unambiguous_texts]
        ),
        RUN_DATE,
    )
    assert_rows_equal(
        recovered_df.filter("row_id < 3").selectExpr(
            "string(performed_on)", "string(other_reading)", "can_be_paid"
        ),
        [
            ("2022-04-03", None, True),
            ("2022-03-04", None, True),
            ("2022-04-03", "2022-03-04", False),
        ],
    )


def test_dates_round_trip_through_each_format(spark):
    dates = [dt.date(2021, 5, 1) + dt.timedelta(days=n) for n in range(0, 730, 5)]
    formats = [
        "%d.%m.%Y",
        "%d/%m/%y",
        "%d-%m-%Y %H:%M",
        "%d %B %Y",
        "%b %d, %Y",
        "%Y.%m.%d",
        "%Y%m%d",
    ]
    cases = [(date.strftime(fmt), date) for date in dates for fmt in formats]
    recovered_df = recover_dates(
        create_raw_visits_df(spark, [text for text, _ in cases]), RUN_DATE
    )
    assert_rows_equal(recovered_df.select("date_text", "performed_on"), cases)


def test_date_recovery_covers_every_unparseable_date(spark, medium_data):
    rejected_rows = [
        row
        for row in read_table_rows(medium_data, "raw_visits")
        if parse_date(row["date_text"]) == "unreadable"
    ]
    assert_rows_equal(
        free_form_date_recovery(spark, medium_data).select("row_id"),
        [(row["row_id"],) for row in rejected_rows],
    )


def test_recovers_only_unambiguous_fees(spark):
    cases = {
        "R$ 1.084,05": "1084.05",
        "150,5": "150.50",
        "-R$ 20": "-20.00",
        "1,234.50 BRL": "1234.50",
    }
    cases |= {
        "1.000.000": "1000000.00",
        "80 reais": "80.00",
        "R$ 12 500,00": "12500.00",
    }
    cases |= dict.fromkeys(
        ["150 50", "150 reais 50", "R$ 150 R$ 200", "150 200", "R$ 150 reais"]
    )
    cases |= dict.fromkeys(["1,500", "R$ 1.500", "a combinar", "12,34,56", "9" * 20])
    rows = [
        make_visit(n, date_text="2023-03-01", fee_text=text)
        for n, text in enumerate([*cases, "150", " "])
    ]
    actual_df = recover_fees(create_df(spark, "raw_visits", rows)).selectExpr(
        "fee_text", "string(fee)", "can_be_paid"
    )
    assert_rows_equal(
        actual_df, [(text, fee, fee is not None) for text, fee in cases.items()]
    )


def test_fee_recovery_covers_every_unparseable_fee(spark, medium_data):
    rejected_sql = f"SELECT row_id FROM ({load_query_sql('raw_visit_landing')}) WHERE reason LIKE '%fee'"
    assert_matches_sql(
        free_form_fee_recovery(spark, medium_data).select("row_id"),
        rejected_sql,
        medium_data,
    )
