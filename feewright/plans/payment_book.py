"""Run monthly payments from a stored ledger, paying each row at most once. Every step is idempotent."""

import datetime as dt
import json
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feewright.conventions import YES
from feewright.functions.money import sum_amount
from feewright.operators.edits import filter_newer_edits, to_baseline_edits
from feewright.operators.ledger import payable_visits
from feewright.operators.statements import has_line_keys
from feewright.plans.payment_run import RunOptions, pay_visits, read_published_archive
from feewright.schema import DETAIL_COLUMNS, LEDGER_COLUMNS, require_columns
from feewright.storage import filesystem
from feewright.storage.sieve import split_by_bloom_filter, split_by_exact_bitmap
from feewright.storage.table import Table
from feewright.storage.workspace import prepare_skew_join_lookup


class OpenRunError(RuntimeError):
    """Raised when a step is called out of order. A run must be opened, paid and closed before the next is opened."""


@dataclass(frozen=True)
class _RunSelection:
    """The criteria a run used to select its visits, stored so that later steps can avoid a full ledger scan."""

    run_date: str
    require_confirmed: bool
    # Ledger bookmarks: the run scanned the rows written between them, and has no older rows to mark as sent.
    since: int
    until: int


class PaymentBook:
    """A folder containing a stored copy of the `ledger`, its payment runs, and their payment records.

    Opening a run snapshots its visits. The archive, sent flags and payment records all derive from that snapshot, so
    they stay consistent even if the ledger is edited or the job is interrupted between steps. `paid_visits` has one
    row per paid visit, and `payments` has one per run and payee. Archives are stored in `runs/<run date>`.

    The first run scans the full ledger. Later runs are incremental: they read only the rows written since the
    previous run was opened, plus the visits that run left unpaid.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = filesystem.qualify_path(spark, folder)
        self.ledger = Table(spark, f"{folder}/ledger", key=["row_id"])
        self.paid_visits = Table(spark, f"{folder}/paid_visits")
        self.payments = Table(spark, f"{folder}/payments")

    def add_rows(self, ledger: DataFrame) -> None:
        """Insert the rows whose `row_id` is not stored yet. Use `merge` to update existing rows."""
        require_columns(ledger, LEDGER_COLUMNS)
        rows = to_baseline_edits(ledger).withColumn("sent_on", F.lit(None).cast("date"))
        self.ledger.write(
            rows.join(self.ledger.read(), "row_id", "left_anti")
            if self.ledger.exists()
            else rows
        )

    def merge(self, edits: DataFrame) -> None:
        """Apply edits, which may arrive out of order. Paid visits stay marked as sent regardless of the edits."""
        stored = self.ledger.read(
            needed=edits.select(F.col("row_id").cast(LEDGER_COLUMNS["row_id"]))
        )
        paid = stored.filter("sent_on IS NOT NULL").select("row_id", "sent_on")
        self.ledger.write(
            _mark_sent(
                filter_newer_edits(edits, stored).join(paid, "row_id", "left"),
                F.col("sent_on"),
            )
        )

    def read(self) -> DataFrame:
        """Return the current ledger with `sent_on`, the date of the run that paid each row."""
        return (
            self.ledger.read()
            .filter("edit_kind != 'delete'")
            .select(*LEDGER_COLUMNS, "sent_on")
        )

    def run(self, run_date: dt.date, options: RunOptions = RunOptions()) -> DataFrame:
        """Open, pay and close a run, or resume an interrupted one. Returns its archive."""
        archive = self.pay(run_date, options)
        self.close_run(run_date)
        return archive

    def open_run(self, run_date: dt.date, require_confirmed: bool = True) -> None:
        """Snapshot the run's payable visits, unless the snapshot already exists."""
        if self._taken(run_date).exists():
            return
        prior_dates = [
            entry.base_name for entry in filesystem.list_folder(f"{self.folder}/runs")
        ]
        prior_dates = [
            prior_date for prior_date in prior_dates if self._taken(prior_date).exists()
        ]
        for prior_date in prior_dates:
            if not self.payments.has(_run_tag(prior_date)):
                raise OpenRunError(
                    f"close the run of {prior_date} first, or its visits would be paid again"
                )
        previous = self._last_opening(prior_dates, require_confirmed)
        selection = _RunSelection(
            str(run_date),
            require_confirmed,
            previous.until if previous else 0,
            self.ledger.bookmark(),
        )
        rows = self.ledger.read_since(selection.since)
        if previous:
            rows = rows.unionByName(self._left_open(previous.run_date, rows))
        filesystem.write_file(
            self._opening_file(run_date), [json.dumps(asdict(selection)).encode()]
        )
        self._taken(run_date).replace(_filter_payable(rows, require_confirmed))

    def pay(self, run_date: dt.date, options: RunOptions = RunOptions()) -> DataFrame:
        """Open the run, then write and return its archive. For a closed run, return the existing archive."""
        self.open_run(run_date, options.require_confirmed)
        if self.payments.has(_run_tag(run_date)):
            return read_published_archive(self.spark, self._run_folder(run_date))
        visits = self._taken(run_date).read().select(*DETAIL_COLUMNS)
        return pay_visits(visits, self._run_folder(run_date), run_date, options)

    def close_run(self, run_date: dt.date) -> None:
        """Mark the run's billed visits as sent and record their payments. Visits with a null line key stay unpaid."""
        if not self._taken(run_date).exists():
            raise OpenRunError(f"no run of {run_date} has been opened")
        tag = _run_tag(run_date)
        run_date_col = F.lit(run_date)
        billed = self._taken(run_date).read().filter(has_line_keys())
        paid = billed.select(run_date_col.alias("run_date"), "row_id", "payee", "fee")
        if not self.ledger.has(tag):
            selection = self._opening(run_date)
            self.ledger.write(
                _mark_sent(
                    self._as_stored_now(billed, selection.since if selection else 0),
                    run_date_col,
                ),
                tag=tag,
            )
        self.paid_visits.write(paid, tag=tag)
        totals = paid.groupBy("run_date", "payee").agg(
            F.count("*").alias("visit_count"), sum_amount().alias("amount")
        )
        # Write payments last: this tag is the commit marker that closes the run.
        self.payments.write(totals, tag=tag)

    def _last_opening(
        self, run_dates: list[str], require_confirmed: bool
    ) -> _RunSelection | None:
        """Return the latest selection to continue from. Skip confirmed-only runs if unconfirmed visits are needed."""
        selections = filter(None, map(self._opening, run_dates))
        compatible = (
            selection
            for selection in selections
            if require_confirmed or not selection.require_confirmed
        )
        return max(compatible, key=lambda selection: selection.until, default=None)

    def _left_open(self, run_date: str, changed_rows: DataFrame) -> DataFrame:
        """Return the rows a closed run selected but did not mark as sent, except those changed since it was opened."""
        unsent = (
            self._taken(run_date).read().filter(~has_line_keys() | F.isnull("row_id"))
        )
        changed_ids = changed_rows.selectExpr("row_id AS changed_id")
        return unsent.join(
            changed_ids, F.expr("row_id <=> changed_id"), "left_anti"
        ).select(changed_rows.columns)

    def _as_stored_now(self, snapshot: DataFrame, since: int) -> DataFrame:
        """Return the current ledger rows for the IDs in `snapshot`, fetching only where it is stale or incomplete."""
        stored = self.ledger.read_since(since, needed=snapshot)
        if not set(stored.columns) <= set(snapshot.columns):
            return stored.join(snapshot, "row_id", "left_semi")
        versions = stored.select("row_id", "edit_id")
        candidates, _ = split_by_exact_bitmap(
            versions, snapshot, ["row_id"]
        ) or split_by_bloom_filter(versions, snapshot, ["row_id"])
        version_pairs = candidates.join(
            snapshot.selectExpr("row_id", "edit_id AS seen"), "row_id"
        )
        is_changed = F.expr("count(*) > 1 OR bool_or(NOT edit_id <=> seen) AS differs")
        changed_ids = prepare_skew_join_lookup(
            version_pairs.groupBy("row_id")
            .agg(is_changed)
            .filter("differs")
            .select("row_id")
        )
        snapshot_rows = snapshot.filter("row_id IS NOT NULL").select(stored.columns)
        if changed_ids.isEmpty():
            return snapshot_rows
        changed_rows = self.ledger.read_since(since, needed=changed_ids).join(
            changed_ids, "row_id", "left_semi"
        )
        return snapshot_rows.join(changed_ids, "row_id", "left_anti").unionByName(
            changed_rows
        )

    def _run_folder(self, run_date: dt.date | str) -> str:
        return f"{self.folder}/runs/{run_date}"

    def _opening_file(self, run_date: dt.date | str) -> str:
        return f"{self._run_folder(run_date)}/opening.json"

    def _opening(self, run_date: dt.date | str) -> _RunSelection | None:
        """Return the run's stored selection, or None if it is missing, which only results in a wider ledger scan."""
        path = self._opening_file(run_date)
        return (
            _RunSelection(**json.loads(filesystem.read_file(path)))
            if filesystem.exists(path)
            else None
        )

    def _taken(self, run_date: dt.date | str) -> Table:
        return Table(self.spark, f"{self._run_folder(run_date)}/taken")


def _filter_payable(stored: DataFrame, require_confirmed: bool) -> DataFrame:
    """Return the payable visits with all stored columns, so that they can later be written back as sent."""
    extra_cols = [name for name in stored.columns if name not in DETAIL_COLUMNS]
    return payable_visits(
        stored.filter("edit_kind != 'delete'"), require_confirmed, extra_cols
    )


def _mark_sent(rows: DataFrame, sent_on: Column) -> DataFrame:
    return rows.withColumns(
        {
            "sent": F.when(sent_on.isNull(), F.col("sent")).otherwise(YES),
            "sent_on": sent_on,
        }
    )


def _run_tag(run_date: dt.date | str) -> str:
    return f"run-{run_date}"
