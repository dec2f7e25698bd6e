"""Queries that keep persisted tables in sync with ledger edits and payments."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from feewright.operators.edits import sent_adjustments
from feewright.plans import ledger_upkeep
from feewright.plans.payment_book import PaymentBook
from feewright.queries import RUN_DATE
from feewright.queries.sql_terms import (
    AMOUNT_DUE,
    EARNED,
    EDITED_LEDGER,
    IS_COMPLETE,
    IS_PAYABLE,
    LATEST_EDITS,
    LINE_COLUMNS_SQL,
    LINE_COUNT,
    MONTH,
    sum_amount_sql,
)
from feewright.sources.tables import read_edits, read_ledger
from feewright.storage.workspace import new_temp_folder

_OLD_AND_NEW = f"""(
    SELECT *, {MONTH} AS service_month
    FROM (SELECT *, false AS is_new FROM visit_ledger UNION ALL BY NAME SELECT *, true AS is_new FROM {EDITED_LEDGER})
    WHERE {IS_PAYABLE} AND payee IS NOT NULL)"""

LEDGER_MERGE_SQL = f"SELECT * FROM {EDITED_LEDGER}"


def ledger_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the change feed into a persisted copy of the ledger and return the result."""
    ledger_table = ledger_upkeep.EditedLedger(spark, new_temp_folder(spark, "ledger"))
    ledger_table.start(read_ledger(spark, data_dir))
    ledger_table.merge(read_edits(spark, data_dir))
    return ledger_table.read()


MARK_VISITS_SENT_SQL = f"""
SELECT row_id, payee, fee, IF(billed, 'SIM', sent) AS sent, confirmed, IF(billed, DATE '2023-05-02', NULL) AS sent_on
FROM (SELECT *, {IS_PAYABLE} AND {IS_COMPLETE} AS billed FROM visit_ledger)"""


def mark_visits_sent(
    spark: SparkSession, data_dir: str, run_date: dt.date = RUN_DATE
) -> DataFrame:
    """Mark a run's billed visits as sent in a persisted copy of the ledger to prevent duplicate payment."""
    payment_book = PaymentBook(spark, new_temp_folder(spark, "payments"))
    payment_book.add_rows(read_ledger(spark, data_dir))
    payment_book.open_run(run_date)
    payment_book.close_run(run_date)
    return payment_book.read().select(
        "row_id", "payee", "fee", "sent", "confirmed", "sent_on"
    )


STATEMENT_REFRESH_SQL = f"""
SELECT payee, {LINE_COLUMNS_SQL}, IF(old_quantity = 0, 'added', IF(new_quantity = 0, 'removed', 'changed')) AS change_kind,
       old_quantity, new_quantity, (fee::DECIMAL(28,2) * (new_quantity - old_quantity))::DECIMAL(28,2) AS total_change
FROM (SELECT payee, {LINE_COLUMNS_SQL}, count(*) FILTER (WHERE NOT is_new) AS old_quantity,
             count(*) FILTER (WHERE is_new) AS new_quantity
      FROM {_OLD_AND_NEW} WHERE {IS_COMPLETE} GROUP BY ALL)
WHERE old_quantity != new_quantity"""


def statement_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply edits to the persisted statement lines and return the lines whose quantity changed."""
    ledger = read_ledger(spark, data_dir)
    lines_table = ledger_upkeep.IncrementalStatementLines(
        spark, new_temp_folder(spark, "lines")
    )
    lines_table.rebuild(ledger)
    return lines_table.refresh(ledger, read_edits(spark, data_dir))


STATEMENT_REISSUE_SQL = f"""
WITH contents AS (
    SELECT payee, is_new, count(*) AS detail_rows, {AMOUNT_DUE} AS amount_due,
           list((row_id, {LINE_COLUMNS_SQL}, participant_id, visit_label) ORDER BY row_id) AS content
    FROM {_OLD_AND_NEW} GROUP BY ALL)
SELECT payee, IF(o.content IS NULL, 'new', IF(n.content IS NULL, 'withdrawn', 'replaced')) AS outcome,
       n.detail_rows, n.amount_due
FROM (FROM contents WHERE NOT is_new) o FULL JOIN (FROM contents WHERE is_new) n USING (payee)
WHERE o.content IS DISTINCT FROM n.content"""


def statement_reissue(
    spark: SparkSession, data_dir: str, run_date: dt.date = RUN_DATE
) -> DataFrame:
    """Reissue only the statements changed by edits, and withdraw those that are no longer due."""
    ledger = read_ledger(spark, data_dir)
    edits = read_edits(spark, data_dir)
    return ledger_upkeep.reissue_statements(
        ledger, edits, new_temp_folder(spark, "reissue"), run_date
    )


SENT_VISIT_ADJUSTMENTS_SQL = f"""
WITH paid AS (SELECT * FROM visit_ledger SEMI JOIN ledger_edits USING (row_id) WHERE sent = 'SIM'),
     owed AS (SELECT * FROM {LATEST_EDITS} SEMI JOIN paid USING (row_id) WHERE edit_kind != 'delete')
SELECT row_id, payee, {sum_amount_sql(where="was_paid")}::DECIMAL(18,2) AS paid,
       {sum_amount_sql(where="NOT was_paid")}::DECIMAL(18,2) AS owed, {sum_amount_sql("IF(was_paid, -fee, fee)")} AS adjustment
FROM (SELECT row_id, payee, fee, true AS was_paid FROM paid UNION ALL SELECT row_id, payee, fee, false FROM owed)
WHERE payee IS NOT NULL GROUP BY row_id, payee HAVING adjustment != 0"""


def sent_visit_adjustments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute top-ups and clawbacks for visits that were corrected, reassigned or deleted after being sent."""
    return sent_adjustments(read_ledger(spark, data_dir), read_edits(spark, data_dir))


VISIT_HISTORY_SQL = """
WITH states AS (
    SELECT row_id, NULL::TIMESTAMP AS valid_from, NULL::BIGINT AS edit_id, payee, fee, sent, confirmed, false AS deleted
    FROM visit_ledger
    UNION SELECT row_id, edited_at, edit_id, payee, fee, sent, confirmed, false
    FROM ledger_edits WHERE edit_kind != 'delete'
    UNION SELECT row_id, edited_at, edit_id, NULL, NULL, NULL, NULL, true FROM ledger_edits WHERE edit_kind = 'delete'),
changes AS (
    SELECT *, (payee, fee, sent, confirmed, deleted) AS state FROM states
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY row_id ORDER BY valid_from NULLS FIRST, edit_id))
SELECT row_id, row_number() OVER w AS version_no, payee, fee, sent, confirmed, deleted, valid_from,
       lead(valid_from) OVER w AS valid_to
FROM changes WINDOW w AS (PARTITION BY row_id ORDER BY valid_from NULLS FIRST, edit_id)"""


def visit_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the audit trail: an SCD Type 2 history of each row's payee, fee and status flags."""
    audit_trail = ledger_upkeep.AuditTrail(spark, new_temp_folder(spark, "history"))
    audit_trail.start(read_ledger(spark, data_dir))
    audit_trail.record(read_edits(spark, data_dir))
    return audit_trail.versions.read()


MONTHLY_RUN_BACKFILL_SQL = f"""
SELECT (date_trunc('month', entered_at) + INTERVAL 1 MONTH)::DATE AS run_date, payee, count(*) AS visit_count,
       {LINE_COUNT} AS line_count, {sum_amount_sql()} AS amount,
       {sum_amount_sql(where="performed_on < date_trunc('month', entered_at)")} AS late_amount
FROM {EARNED} WHERE entered_at IS NOT NULL GROUP BY ALL"""


def monthly_run_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill statement lines for all past monthly runs and return totals per run and payee."""
    runs = ledger_upkeep.MonthlyRuns(spark, new_temp_folder(spark, "monthly-runs"))
    runs.backfill(read_ledger(spark, data_dir))
    return runs.totals()
