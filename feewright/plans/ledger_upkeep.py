"""Keep stored tables in sync with ledger edits and payments. Every step is idempotent."""

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feewright.functions.dates import format_month
from feewright.functions.flags import is_complete, is_confirmed
from feewright.functions.money import sum_amount, multiply_fee
from feewright.limits import Limits
from feewright.operators.edits import (
    TRACKED_COLUMNS,
    apply_edits,
    get_changed_visits,
    build_initial_history,
    build_version_history,
    get_latest_edits,
    filter_newer_edits,
    to_baseline_edits,
)
from feewright.operators.ledger import payable_visits
from feewright.operators.statements import has_line_keys, build_statement_lines
from feewright.plans.documents import write_statements
from feewright.schema import LEDGER_COLUMNS, LINE_KEYS
from feewright.session import session_settings, get_max_shuffle_partitions
from feewright.sources.statements import read_statement_stats
from feewright.storage.table import Table
from feewright.storage.workspace import prepare_skew_join_lookup, pin

_SINGLE_SORT_CONF = {
    # Above 128 groups, the partial and final object hash aggregates each fall back to a sort. SortAggregate needs one.
    "spark.sql.execution.useObjectHashAggregateExec": "false",
    # Each write task handles one large run or a few small ones, so it can use concurrent writers instead of sorting.
    "spark.sql.maxConcurrentOutputFileWriters": "8",
}


class EditedLedger:
    """A stored copy of the ledger's sheet columns that edits are merged into.

    Each row tracks the last edit applied to it, and deleted rows are kept as tombstones. A late-arriving
    older edit is therefore ignored and cannot restore a deleted row.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.table = Table(spark, path, key=["row_id"])

    def start(self, ledger: DataFrame) -> None:
        """Initialize the table from `ledger`, unless it is already initialized."""
        self.table.replace(to_baseline_edits(ledger), tag="start")

    def merge(self, edits: DataFrame) -> None:
        self.table.write(filter_newer_edits(edits, self.table.read()))

    def read(self) -> DataFrame:
        active_rows = self.table.read().filter("edit_kind != 'delete'")
        return active_rows.selectExpr(*LEDGER_COLUMNS, "edit_id AS last_edit_id")


class IncrementalStatementLines:
    """A table of statement lines that is updated incrementally from ledger edits."""

    def __init__(self, spark: SparkSession, path: str):
        self.table = Table(spark, path, key=LINE_KEYS)

    def rebuild(self, ledger: DataFrame) -> None:
        self.table.replace(build_statement_lines(payable_visits(ledger)))

    def refresh(self, ledger: DataFrame, edits: DataFrame) -> DataFrame:
        """Rewrite the lines affected by `edits`. `ledger` must be the pre-edit state that the stored lines reflect.

        Returns the lines whose quantity changed.
        """
        latest_edits = prepare_skew_join_lookup(get_latest_edits(edits))
        changes = get_changed_visits(ledger, latest_edits).filter(has_line_keys())
        line_deltas = prepare_skew_join_lookup(
            changes.groupBy(*LINE_KEYS).agg(F.sum("change").alias("change"))
        )
        visits = pin(
            payable_visits(apply_edits(ledger, latest_edits)).join(
                line_deltas, list(LINE_KEYS), "left_semi"
            )
        )
        lines = build_statement_lines(visits)
        self.table.write(lines, remove=line_deltas)

        changed_lines = (
            line_deltas.filter("change != 0")
            .join(lines, list(LINE_KEYS), "left")
            .fillna(0, ["quantity"])
        )
        return changed_lines.selectExpr(
            *LINE_KEYS,
            "CASE quantity WHEN change THEN 'added' WHEN 0 THEN 'removed' ELSE 'changed' END AS change_kind",
            "quantity - change AS old_quantity",
            "quantity AS new_quantity",
        ).withColumn(
            "total_change", multiply_fee("fee", F.expr("new_quantity - old_quantity"))
        )


def reissue_statements(
    ledger: DataFrame,
    edits: DataFrame,
    output: str,
    run_date: dt.date,
    limits: Limits = Limits(),
) -> DataFrame:
    """Write the `statements` that the edits change or create, and a table of those that are `withdrawn`.

    Returns each affected payee's `outcome`, with the row count and amount due of the new workbook.
    """
    latest_edits = prepare_skew_join_lookup(get_latest_edits(edits))
    changes = prepare_skew_join_lookup(
        get_changed_visits(ledger, latest_edits)
        .groupBy("payee")
        .agg(F.sum("change").alias("rows_gained"))
    )
    visits = payable_visits(apply_edits(ledger, latest_edits)).join(
        changes, "payee", "left_semi"
    )
    stats = read_statement_stats(
        write_statements(visits, f"{output}/statements", run_date, limits)
    )
    outcome_expr = """CASE WHEN detail_rows IS NULL THEN 'withdrawn'
                      WHEN detail_rows = rows_gained THEN 'new' ELSE 'replaced' END AS outcome"""
    outcomes = pin(
        changes.join(stats, "payee", "left").selectExpr(
            "payee", outcome_expr, "detail_rows", "amount_due"
        )
    )
    Table(ledger.sparkSession, f"{output}/withdrawn").replace(
        outcomes.filter("outcome = 'withdrawn'").select("payee")
    )
    return outcomes


class AuditTrail:
    """The history of every ledger row (`versions`), and the edit log it is derived from (`journal`)."""

    def __init__(self, spark: SparkSession, folder: str):
        self.versions = Table(spark, f"{folder}/versions", key=["row_id"])
        self.journal = Table(spark, f"{folder}/journal")

    def start(self, ledger: DataFrame) -> None:
        """Write the initial version of every row, unless the history is already initialized."""
        self.versions.replace(build_initial_history(ledger), tag="start")

    def record(self, edits: DataFrame) -> None:
        """Rebuild the history of rows with new edits, since a late-arriving edit may fall between existing ones."""
        edits = edits.select(
            "edit_id", "row_id", "edited_at", "edit_kind", *TRACKED_COLUMNS
        ).distinct()
        journal = self.journal.read() if self.journal.exists() else None
        new_edits = pin(
            edits if journal is None else edits.join(journal, "edit_id", "left_anti")
        )
        affected_ids = prepare_skew_join_lookup(new_edits.select("row_id").distinct())
        replay_edits = (
            new_edits
            if journal is None
            else new_edits.unionByName(
                journal.join(affected_ids, "row_id", "left_semi")
            )
        )
        initial_versions = (
            self.versions.read()
            .filter("valid_from IS NULL")
            .join(affected_ids, "row_id", "left_semi")
        )
        self.versions.write(build_version_history(initial_versions, replay_edits))
        # Write the journal last: if the job fails between the two writes, a retry reprocesses these edits.
        self.journal.write(new_edits)


class MonthlyRuns:
    """The statement lines of past monthly runs. A visit is paid on the first of the month after its entry."""

    def __init__(self, spark: SparkSession, path: str):
        self.lines = Table(
            spark, path, key=["run_date"], partition=F.unix_date("run_date")
        )

    def backfill(self, ledger: DataFrame) -> None:
        """Write the runs that are not stored yet."""
        visits = self._visits_by_run(ledger)
        if self.lines.exists():
            existing_runs = self.lines.read().select("run_date").distinct()
            # Safe to broadcast: there is only one row per month.
            visits = visits.join(F.broadcast(existing_runs), "run_date", "left_anti")
        self._write(visits)

    def redo(self, ledger: DataFrame, run_dates: Sequence[dt.date]) -> None:
        """Recompute and overwrite the partitions for `run_dates`, leaving other runs unchanged."""
        visits = self._visits_by_run(ledger).filter(F.col("run_date").isin(*run_dates))
        target_runs = ledger.sparkSession.createDataFrame(
            [(run_date,) for run_date in run_dates], "run_date date"
        )
        self._write(visits, remove=target_runs)

    def totals(self) -> DataFrame:
        """Return visit and line counts, the amount, and the part entered after its service month, per run and payee."""
        is_late = F.col("service_month") < format_month(F.add_months("run_date", -1))
        return (
            self.lines.read()
            .groupBy("run_date", "payee")
            .agg(
                F.sum("quantity").alias("visit_count"),
                F.count("*").alias("line_count"),
                sum_amount("total").alias("amount"),
                sum_amount("total", where=is_late).alias("late_amount"),
            )
        )

    def _write(self, visits: DataFrame, remove: DataFrame | None = None) -> None:
        spark = visits.sparkSession
        lines = build_statement_lines(
            visits, per=["run_date"], max_tasks=get_max_shuffle_partitions(spark)
        )
        with session_settings(spark, _SINGLE_SORT_CONF):
            self.lines.write(lines, remove=remove)

    @staticmethod
    def _visits_by_run(ledger: DataFrame) -> DataFrame:
        eligible_visits = ledger.filter(
            is_confirmed() & is_complete() & F.isnotnull("entered_at")
        )
        run_date = F.expr("last_day(CAST(entered_at AS date)) + 1")
        return eligible_visits.withColumns(
            {"service_month": format_month(), "run_date": run_date}
        )
