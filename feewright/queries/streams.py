"""Queries that replay a table through a streaming job in micro-batches and return the final result."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from feewright.queries import RUN_DATE
from feewright.queries.sql_terms import (
    AMOUNT_DUE,
    EDITED_LEDGER,
    IS_PAYABLE,
    sum_amount_sql,
)
from feewright.queries.statements import PAYEE_TOTALS_SQL, STATEMENT_LINES_SQL
from feewright.schema import BILLING_COLUMNS, LEDGER_COLUMNS, VISIT_KEY_COLUMNS
from feewright.sources.archives import read_members
from feewright.sources.tables import (
    read_ledger,
    read_registry,
    table_path,
    table_schema,
)
from feewright.storage.workspace import new_temp_folder
from feewright.streaming import amounts, intake
from feewright.streaming.job import replay_as_stream
from feewright.streaming.uploads import UploadRuns

_FLAGS = ("sent", "confirmed")
_EDIT = ("row_id", "edit_id", "edited_at", "edit_kind")


def _replay_table(
    spark: SparkSession, data_dir: str, table: str, *columns: str
) -> DataFrame:
    return replay_as_stream(
        spark, table_path(data_dir, table), table_schema(table, columns)
    )


def stream_upload_runs(
    spark: SparkSession, data_dir: str, run_date: dt.date = RUN_DATE
) -> DataFrame:
    """Write one archive per incoming workbook and list the statements across all archives."""
    job = UploadRuns(spark, new_temp_folder(spark, "upload-runs"), run_date)
    run_log = job.catch_up(_replay_table(spark, data_dir, "ledger_workbooks"))
    statements = read_members(run_log.filter("location IS NOT NULL")).filter(
        "payee IS NOT NULL"
    )
    return statements.selectExpr(
        "run_id AS workbook_id", "payee", "member_no", "detail_rows", "amount_due"
    )


STREAM_PAYEE_TOTALS_SQL = f"""
SELECT payee, first_row_id, payable_rows, amount_due,
       EXISTS (FROM doctor_registry r WHERE r.payee = t.payee) AS registered
FROM ({PAYEE_TOTALS_SQL}) t"""


def stream_payee_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each payee's amount due from the ledger stream and flag unregistered payees."""
    job = amounts.PayeeTotals(
        spark, new_temp_folder(spark, "totals"), read_registry(spark, data_dir)
    )
    return job.catch_up(
        _replay_table(
            spark, data_dir, "visit_ledger", "row_id", *BILLING_COLUMNS, *_FLAGS
        )
    )


STREAM_STATEMENT_LINES_SQL = f"SELECT * EXCLUDE (line_no) FROM ({STATEMENT_LINES_SQL})"


def stream_statement_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build statement lines from the ledger stream, allowing rows to arrive out of order."""
    job = amounts.StatementLines(spark, new_temp_folder(spark, "lines"))
    return job.catch_up(_replay_table(spark, data_dir, "visit_ledger", *LEDGER_COLUMNS))


STREAM_LEDGER_EDITS_SQL = f"""
SELECT payee, count(*) AS payable_rows, {AMOUNT_DUE} AS amount_due
FROM {EDITED_LEDGER} WHERE {IS_PAYABLE} AND payee IS NOT NULL GROUP BY payee"""


def stream_ledger_edits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update each payee's amount due as visits are confirmed, corrected, sent or deleted."""
    job = amounts.IncrementalPayeeTotals(spark, new_temp_folder(spark, "totals"))
    job.begin_with(read_ledger(spark, data_dir))
    return job.catch_up(
        _replay_table(
            spark, data_dir, "ledger_edits", *_EDIT, *BILLING_COLUMNS, *_FLAGS
        )
    )


STREAM_DUPLICATE_ALERTS_SQL = f"""
SELECT study, participant_id, visit_label, service_type, performed_on, count(*) AS copies,
       min(row_id) AS first_row_id, max(row_id) AS last_row_id, count(*) FILTER (WHERE {IS_PAYABLE}) AS payable_copies
FROM visit_ledger WHERE study || participant_id || visit_label || service_type || performed_on IS NOT NULL
GROUP BY ALL HAVING copies > 1"""


def stream_duplicate_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit alerts for duplicate entries of a service for the same participant and date."""
    job = intake.DuplicateAlerts(spark, new_temp_folder(spark, "alerts"))
    return job.catch_up(
        _replay_table(
            spark, data_dir, "visit_ledger", "row_id", *VISIT_KEY_COLUMNS, *_FLAGS
        )
    )


STREAM_WEEKLY_INTAKE_SQL = f"""
SELECT site, entered_at::DATE - back::INTEGER AS window_start, count(*) AS row_count,
       count(*) FILTER (WHERE entered_at::DATE - performed_on > 30) AS late_rows,
       {sum_amount_sql(where=IS_PAYABLE)} AS payable_fees
FROM (SELECT *, unnest(range(7)) AS back FROM visit_ledger WHERE site IS NOT NULL AND entered_at IS NOT NULL)
GROUP BY ALL"""


def stream_weekly_intake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate entry counts and payable fees per site over a seven-day window that slides by one day."""
    job = intake.WeeklyIntake(spark, new_temp_folder(spark, "intake"))
    return job.catch_up(
        _replay_table(
            spark,
            data_dir,
            "visit_ledger",
            "site",
            "performed_on",
            "entered_at",
            "fee",
            *_FLAGS,
        )
    )


STREAM_ENTRY_SESSIONS_SQL = f"""
WITH entries AS (
    SELECT *, entered_at > lag(entered_at) OVER (PARTITION BY site ORDER BY entered_at) + INTERVAL 30 MINUTE AS opens
    FROM visit_ledger WHERE site IS NOT NULL AND entered_at IS NOT NULL)
SELECT site, min(entered_at) AS first_entry, max(entered_at) AS last_entry, count(*) AS row_count,
       count(*) FILTER (WHERE confirmed IS DISTINCT FROM 'SIM') AS unconfirmed_rows, {sum_amount_sql()} AS fees
FROM (SELECT *, count(*) FILTER (WHERE opens) OVER (PARTITION BY site ORDER BY entered_at) AS sitting FROM entries)
GROUP BY site, sitting"""


def stream_entry_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each site's entries into session windows separated by gaps of more than 30 minutes."""
    job = intake.EntrySessions(spark, new_temp_folder(spark, "sessions"))
    return job.catch_up(
        _replay_table(
            spark, data_dir, "visit_ledger", "site", "entered_at", "fee", "confirmed"
        )
    )


STREAM_CONFIRMATION_DELAY_SQL = """
SELECT v.row_id, v.payee, entered_at, min(edited_at) AS confirmed_at,
       (confirmed_at::DATE - entered_at::DATE)::INTEGER AS wait_days
FROM visit_ledger v
LEFT JOIN (FROM ledger_edits WHERE edit_kind != 'delete' AND confirmed = 'SIM') e
       ON e.row_id = v.row_id AND edited_at BETWEEN entered_at AND entered_at + INTERVAL 60 DAY
WHERE v.sent = 'NAO' AND v.confirmed IS DISTINCT FROM 'SIM' AND entered_at IS NOT NULL
GROUP BY v.row_id, v.payee, entered_at"""


def stream_confirmation_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the delay until each unconfirmed visit is confirmed, or null if no edit confirms it within 60 days."""
    ledger = _replay_table(
        spark, data_dir, "visit_ledger", "row_id", "payee", "entered_at", *_FLAGS
    )
    edits = _replay_table(spark, data_dir, "ledger_edits", *_EDIT, "confirmed")
    return intake.ConfirmationDelays(
        spark, new_temp_folder(spark, "confirmations")
    ).catch_up(ledger, edits)
