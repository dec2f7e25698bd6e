"""Test that table updates are order-independent, idempotent and recoverable after an interruption."""

import datetime as dt

import pytest

from feewright.operators.edits import apply_edits, get_latest_edits
from feewright.operators.ledger import payable_visits
from feewright.operators.statements import build_statement_lines
from feewright.plans import ledger_upkeep
from feewright.sources.tables import read_edits, read_ledger
from feewright.storage.table import Table
from tests.support.compare import assert_matches_sql, assert_rows_equal, load_query_sql
from tests.support.faults import stopped_before_commit
from tests.support.tables import (
    RUN_DATE,
    make_edit,
    create_df,
    read_table_rows,
    make_visit,
)


@pytest.fixture
def ledger(spark, awkward_data):
    return read_ledger(spark, awkward_data)


@pytest.fixture
def deliveries(spark, awkward_data):
    """Return the ledger edits as two overlapping, out-of-order batches."""
    edits = read_table_rows(awkward_data, "ledger_edits")
    return [
        create_df(spark, "ledger_edits", batch) for batch in (edits[200:], edits[:250])
    ]


def test_merge_handles_out_of_order_and_replayed_edits(
    spark, awkward_data, ledger, deliveries, tmp_path
):
    edited_ledger = ledger_upkeep.EditedLedger(spark, str(tmp_path))
    for edits_df in [*deliveries, deliveries[0]]:
        edited_ledger.start(ledger)
        edited_ledger.merge(edits_df)
    assert_matches_sql(
        edited_ledger.read(), load_query_sql("ledger_merge"), awkward_data
    )


def test_audit_trail_handles_late_arriving_edits(
    spark, awkward_data, ledger, deliveries, tmp_path
):
    audit_trail = ledger_upkeep.AuditTrail(spark, str(tmp_path))
    audit_trail.start(ledger)
    audit_trail.record(deliveries[0])
    with stopped_before_commit("journal"):
        audit_trail.record(deliveries[1])
    for edits_df in deliveries:
        audit_trail.record(edits_df)
    assert_matches_sql(
        audit_trail.versions.read(), load_query_sql("visit_history"), awkward_data
    )


def test_incremental_refresh_matches_full_rebuild(
    spark, awkward_data, ledger, tmp_path
):
    edits_df = read_edits(spark, awkward_data)
    lines = ledger_upkeep.IncrementalStatementLines(spark, str(tmp_path))
    lines.rebuild(ledger)
    lines.refresh(ledger, edits_df)
    assert_rows_equal(
        lines.table.read(),
        build_statement_lines(
            payable_visits(apply_edits(ledger, get_latest_edits(edits_df)))
        ).collect(),
    )


def test_reissues_only_changed_statements(spark, tmp_path):
    ledger = [
        make_visit(n, payee=payee)
        for n, payee in enumerate(["same", "relabelled", "gone", "untouched"])
    ]
    edits = [
        make_edit(1, 0, 3, payee="same", performed_on=dt.date(2023, 3, 31)),
        make_edit(2, 1, 3, payee="relabelled", visit_label=None),
        make_edit(3, 2, 3, payee="new"),
    ]
    outcomes_df = ledger_upkeep.reissue_statements(
        create_df(spark, "visit_ledger", ledger),
        create_df(spark, "ledger_edits", edits),
        str(tmp_path),
        RUN_DATE,
    )
    expected = {"relabelled": "replaced", "gone": "withdrawn", "new": "new"}
    assert_rows_equal(outcomes_df.select("payee", "outcome"), expected.items())
    assert sorted(
        file.name.split("_")[2] for file in (tmp_path / "statements").iterdir()
    ) == ["new", "relabelled"]
    assert_rows_equal(Table(spark, str(tmp_path / "withdrawn")).read(), [("gone",)])


def test_backfill_adds_missing_runs_and_redo_overwrites_selected_runs(spark, tmp_path):
    def create_ledger_df(fee, *months):
        return create_df(
            spark,
            "visit_ledger",
            [
                make_visit(m, fee=fee, entered_at=dt.datetime(2023, m, 28))
                for m in months
            ],
        )

    runs = ledger_upkeep.MonthlyRuns(spark, str(tmp_path))
    runs.backfill(create_ledger_df("1.00", 3, 4, 6))
    runs.backfill(create_ledger_df("2.00", 3, 4, 5))
    runs.redo(
        create_ledger_df("3.00", 3, 4, 5), [dt.date(2023, 5, 1), dt.date(2023, 7, 1)]
    )
    assert_rows_equal(
        runs.totals().selectExpr(
            "string(run_date)", "string(amount)", "string(late_amount)"
        ),
        [
            ("2023-04-01", "1.00", "0.00"),
            ("2023-05-01", "3.00", "3.00"),
            ("2023-06-01", "2.00", "2.00"),
        ],
    )
