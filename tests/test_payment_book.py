"""Check that every visit is paid exactly once across monthly payment runs."""

import datetime as dt
from decimal import Decimal

import pytest

from feewright.operators.ledger import payable_visits
from feewright.plans.payment_book import OpenRunError, PaymentBook
from feewright.plans.payment_run import RunOptions
from feewright.sources.archives import read_members
from feewright.storage import table
from tests.support.compare import assert_rows_equal
from tests.support.faults import stopped_before_commit
from tests.support.tables import (
    RUN_DATE,
    make_edit,
    create_df,
    make_visit,
    make_example_ledger,
)

NEXT_RUN = dt.date(2023, 6, 1)
THIRD_RUN = dt.date(2023, 7, 1)


@pytest.fixture
def book(spark, tmp_path):
    return PaymentBook(spark, str(tmp_path))


def test_sent_flags_and_payments_are_consistent_after_interrupted_close(spark, book):
    book.add_rows(create_df(spark, "visit_ledger", make_example_ledger()))
    book.open_run(RUN_DATE)
    with stopped_before_commit("payments"):
        book.close_run(RUN_DATE)
    for run_date in (RUN_DATE, RUN_DATE, NEXT_RUN):
        book.open_run(run_date)
        book.close_run(run_date)

    expected = [
        ("Célia Rocha", 5, "680.10"),
        ("Bruno Lima", 1, "150.00"),
        ("Ana Souza", 1, "320.55"),
    ]
    assert_rows_equal(
        book.payments.read(),
        [
            (RUN_DATE, payee, visit_count, Decimal(total))
            for payee, visit_count, total in expected
        ],
    )
    assert book.paid_visits.read().count() == 7
    assert_rows_equal(payable_visits(book.read()).select("row_id"), [(7,), (12,)])


@pytest.mark.parametrize(
    ("require_confirmed", "unconfirmed_paid_on"), [(True, NEXT_RUN), (False, RUN_DATE)]
)
def test_edits_do_not_cause_duplicate_payments(
    spark, book, require_confirmed, unconfirmed_paid_on
):
    options = RunOptions(require_confirmed=require_confirmed)
    rows = [
        make_visit(1, fee="1.00"),
        make_visit(2, fee="2.00", confirmed="NAO"),
        make_visit(3, fee="4.00", site=None),
    ]
    book.add_rows(create_df(spark, "visit_ledger", rows))
    archives = {RUN_DATE: book.run(RUN_DATE, options)}
    book.merge(
        create_df(
            spark,
            "ledger_edits",
            [make_edit(n, n, 9, fee=f"{2 ** (n - 1)}.00") for n in (1, 2, 3, 4)],
        )
    )
    book.add_rows(create_df(spark, "visit_ledger", [*rows, make_visit(5, fee="16.00")]))
    archives[NEXT_RUN] = book.run(NEXT_RUN, options)

    paid_on = {
        1: RUN_DATE,
        2: unconfirmed_paid_on,
        3: NEXT_RUN,
        4: NEXT_RUN,
        5: NEXT_RUN,
    }
    assert_rows_equal(
        book.paid_visits.read().select("row_id", "run_date"), paid_on.items()
    )
    assert_rows_equal(
        book.read().select("row_id", "sent_on", "sent"),
        [(*entry, "SIM") for entry in paid_on.items()],
    )
    for run_date, archive in archives.items():
        assert read_members(archive).first().amount_due == sum(
            2 ** (n - 1) for n in paid_on if paid_on[n] == run_date
        )


def test_close_run_records_paid_snapshot_despite_ledger_changes(spark, book, tmp_path):
    book.add_rows(create_df(spark, "visit_ledger", [make_visit(1), make_visit(2)]))
    book.pay(RUN_DATE)
    book.merge(
        create_df(
            spark,
            "ledger_edits",
            [
                make_edit(1, 1, 3, fee="999.00"),
                make_edit(2, 2, 3, "delete"),
                make_edit(3, 3, 3),
            ],
        )
    )
    with pytest.raises(OpenRunError, match="close the run of 2023-05-02 first"):
        book.pay(NEXT_RUN)
    book.close_run(RUN_DATE)
    assert_rows_equal(
        book.paid_visits.read().select("row_id", "fee"),
        [(1, Decimal("150.00")), (2, Decimal("150.00"))],
    )

    book.merge(create_df(spark, "ledger_edits", [make_edit(4, 2, 4, "insert")]))
    assert_rows_equal(payable_visits(book.read()).select("row_id"), [(3,)])
    mtimes_before = {file: file.stat().st_mtime_ns for file in tmp_path.rglob("*")}
    assert read_members(book.run(RUN_DATE)).first().amount_due == Decimal("300.00")
    assert {
        file: file.stat().st_mtime_ns for file in tmp_path.rglob("*")
    } == mtimes_before


def test_close_run_preserves_rows_with_duplicate_or_null_ids(spark, book):
    rows = [
        make_visit(1),
        make_visit(1, site="Sul", confirmed="NAO"),
        make_visit(None),
        make_visit(None, site="Sul", sent="SIM"),
        make_visit(2),
    ]
    book.add_rows(create_df(spark, "visit_ledger", rows))
    book.open_run(RUN_DATE)
    book.close_run(RUN_DATE)
    expected_sent = [
        (1, "Norte", RUN_DATE),
        (1, "Sul", RUN_DATE),
        (2, "Norte", RUN_DATE),
    ]
    assert_rows_equal(
        book.read().select("row_id", "site", "sent_on"),
        [*expected_sent, (None, "Norte", None), (None, "Sul", None)],
    )


def test_close_run_rejects_unopened_run(book):
    with pytest.raises(OpenRunError, match="no run of 2023-05-02"):
        book.close_run(RUN_DATE)


def settle_and_verify_run(book, run_date, require_confirmed=True):
    """Open and close a run, asserting that it selects the same visits as a full ledger scan."""
    expected = payable_visits(book.read(), require_confirmed)
    book.open_run(run_date, require_confirmed)
    assert_rows_equal(
        book._taken(run_date).read().select(expected.columns), expected.collect()
    )
    book.close_run(run_date)


def test_incremental_runs_skip_previously_scanned_rows(spark, book, tmp_path):
    book.add_rows(
        create_df(
            spark,
            "visit_ledger",
            [make_visit(1), make_visit(2, confirmed="NAO"), make_visit(3, site=None)],
        )
    )
    initial_files = {
        file: file.read_bytes() for file in tmp_path.glob("ledger/rows-*/*.parquet")
    }
    settle_and_verify_run(book, RUN_DATE)
    book.merge(create_df(spark, "ledger_edits", [make_edit(1, 2, 3)]))
    # Temporarily corrupt the initial data files so that any attempt to rescan them fails.
    for file in initial_files:
        file.write_bytes(b"made unreadable by the test")
    statement = read_members(book.run(NEXT_RUN)).first()
    for file, content in initial_files.items():
        file.write_bytes(content)
    assert initial_files and (statement.detail_rows, statement.amount_due) == (
        2,
        Decimal("150.00"),
    )
    assert_rows_equal(
        book.read().select("row_id", "sent_on"),
        [(1, RUN_DATE), (2, NEXT_RUN), (3, None)],
    )


@pytest.mark.parametrize(
    ("fold", "sift_bytes"), [(3, table.SIFT_BYTES), (table.FOLD, 0)]
)
def test_incremental_runs_match_full_scan(spark, book, monkeypatch, fold, sift_bytes):
    monkeypatch.setattr(table, "FOLD", fold)
    monkeypatch.setattr(table, "SIFT_BYTES", sift_bytes)
    null_site_visits = [make_visit(n, site=None) for n in (1, 2, 3, 4, 4)]
    book.add_rows(
        create_df(
            spark,
            "visit_ledger",
            [
                *null_site_visits,
                make_visit(1),
                make_visit(None),
                make_visit(5, payee=None),
            ],
        )
    )
    book.open_run(RUN_DATE)
    book.merge(
        create_df(
            spark, "ledger_edits", [make_edit(1, 2, 3), make_edit(2, 3, 3, "delete")]
        )
    )
    book.close_run(RUN_DATE)
    settle_and_verify_run(book, THIRD_RUN)
    book.add_rows(
        create_df(
            spark,
            "visit_ledger",
            [
                make_visit(None, sent="SIM"),
                make_visit(6),
                make_visit(6, confirmed="NAO"),
            ],
        )
    )
    late_edits = create_df(
        spark, "ledger_edits", [make_edit(3, 2, 4), make_edit(4, 3, 1)]
    )
    book.merge(late_edits.withColumn("row_id", late_edits.row_id.cast("int")))
    settle_and_verify_run(book, NEXT_RUN)
    expected_sent = [
        (1, RUN_DATE),
        (1, RUN_DATE),
        (2, THIRD_RUN),
        (6, NEXT_RUN),
        (6, NEXT_RUN),
    ]
    assert_rows_equal(
        book.read().select("row_id", "sent_on"),
        [*expected_sent, (4, None), (4, None), (5, None), (None, None)],
    )


def test_run_picks_up_unconfirmed_visits_skipped_by_earlier_runs(spark, book):
    book.add_rows(
        create_df(
            spark,
            "visit_ledger",
            [make_visit(1, confirmed="NAO"), make_visit(2, confirmed="NAO", site=None)],
        )
    )
    for month, require_confirmed in enumerate([True, False, True, False], 5):
        settle_and_verify_run(book, dt.date(2023, month, 1), require_confirmed)
    assert_rows_equal(
        book.paid_visits.read().select("row_id", "run_date"), [(1, NEXT_RUN)]
    )


def test_no_visits_are_missed_after_interrupted_open_or_missing_run_metadata(
    spark, book, tmp_path
):
    book.add_rows(create_df(spark, "visit_ledger", []))
    book.open_run(RUN_DATE)
    (tmp_path / f"runs/{RUN_DATE}/opening.json").unlink()
    book.close_run(RUN_DATE)
    book.add_rows(create_df(spark, "visit_ledger", [make_visit(1)]))
    with stopped_before_commit("taken"):
        book.open_run(NEXT_RUN)
    settle_and_verify_run(book, THIRD_RUN)
    assert_rows_equal(
        book.paid_visits.read().select("row_id", "run_date"), [(1, THIRD_RUN)]
    )
