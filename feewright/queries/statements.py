"""Queries for a payment run's billed visits, statements and notices."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from feewright.conventions import NOTICE_CLOSING, NOTICE_OPENING
from feewright.operators import ledger, mailing, statements
from feewright.plans import documents
from feewright.queries import RUN_DATE
from feewright.queries.sql_terms import (
    AMOUNT_DUE,
    BILLED,
    FILE_NAME,
    IS_COMPLETE,
    LINE_COLUMNS_SQL,
    PAYABLE,
    sum_amount_sql,
)
from feewright.sources.statements import read_details, read_summaries
from feewright.sources.tables import read_ledger
from feewright.storage.workspace import new_temp_folder

PAYABLE_VISITS_SQL = f"""
SELECT row_id, payee, site, study, service_type, service_month, participant_id, visit_label, fee
FROM {PAYABLE}"""


def payable_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return confirmed visits that have not been sent for payment, with their service month."""
    return ledger.payable_visits(read_ledger(spark, data_dir))


UNSENT_VISITS_SQL = """
SELECT row_id, payee, site, study, service_type, strftime(performed_on, '%Y-%m') AS service_month,
       participant_id, visit_label, fee, confirmed
FROM visit_ledger WHERE sent = 'NAO'"""


def unsent_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return visits that have not been sent for payment, regardless of confirmation status."""
    return ledger.payable_visits(
        read_ledger(spark, data_dir), require_confirmed=False, keep=["confirmed"]
    )


UNSENT_TOTALS_SQL = f"""
SELECT payee, count(*) AS unsent_rows,
       count(*) FILTER (WHERE confirmed IS DISTINCT FROM 'SIM') AS unconfirmed_rows,
       {AMOUNT_DUE} AS amount_unsent,
       {sum_amount_sql(where=f"{IS_COMPLETE} AND confirmed = 'SIM'")} AS amount_due,
       (amount_unsent - amount_due)::DECIMAL(28,2) AS amount_held
FROM visit_ledger WHERE sent = 'NAO' AND payee IS NOT NULL GROUP BY payee"""


def unsent_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return unsent totals per payee, including the amount held pending confirmation."""
    return ledger.unsent_totals(read_ledger(spark, data_dir))


RUN_CONTROL_TOTALS_SQL = f"""
SELECT outcome, count(row_id) AS row_count, count(DISTINCT payee) AS payees, {sum_amount_sql()} AS amount
FROM unnest(['already_sent', 'sent_unclear', 'unconfirmed', 'no_payee', 'incomplete', 'billed']) o(outcome)
LEFT JOIN (SELECT *, CASE WHEN sent = 'SIM' THEN 'already_sent'
                          WHEN sent IS DISTINCT FROM 'NAO' THEN 'sent_unclear'
                          WHEN confirmed IS DISTINCT FROM 'SIM' THEN 'unconfirmed'
                          WHEN payee IS NULL THEN 'no_payee'
                          WHEN NOT {IS_COMPLETE} THEN 'incomplete' ELSE 'billed' END AS outcome
           FROM visit_ledger) USING (outcome)
GROUP BY outcome"""


def run_control_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the ledger's row counts and amounts by outcome: billed, or the reason for exclusion."""
    return ledger.control_totals(read_ledger(spark, data_dir))


STATEMENT_LINES_SQL = f"""
SELECT payee, {LINE_COLUMNS_SQL}, row_number() OVER (PARTITION BY payee ORDER BY {LINE_COLUMNS_SQL}) AS line_no,
       count(*) AS quantity, {sum_amount_sql()} AS total,
       coalesce(string_agg(visit_label, ', ' ORDER BY row_id), '') AS visits,
       coalesce(string_agg(participant_id, ', ' ORDER BY row_id), '') AS participants
FROM {BILLED} GROUP BY payee, {LINE_COLUMNS_SQL}"""


def statement_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each payee's billed visits into one line per site, study, month, service and unit fee."""
    return statements.build_numbered_statement_lines(payable_visits(spark, data_dir))


STATEMENT_DETAIL_SQL = f"""
SELECT row_id, payee, row_number() OVER (PARTITION BY payee ORDER BY row_id) AS detail_no, line_no,
       service_month, participant_id, visit_label, fee
FROM {PAYABLE} LEFT JOIN ({STATEMENT_LINES_SQL}) USING (payee, {LINE_COLUMNS_SQL})
WHERE payee IS NOT NULL"""


def statement_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each payee's payable visits, numbered in ledger order, with their statement line numbers."""
    detail = statements.statement_detail(payable_visits(spark, data_dir))
    visit_columns = ("service_month", "participant_id", "visit_label", "fee")
    return detail.select("row_id", "payee", "detail_no", "line_no", *visit_columns)


PAYEE_TOTALS_SQL = f"""
SELECT payee, row_number() OVER (ORDER BY min(row_id)) AS payee_no, min(row_id) AS first_row_id,
       count(*) AS payable_rows, count(*) FILTER (WHERE {IS_COMPLETE}) AS billed_rows,
       {AMOUNT_DUE} AS amount_due
FROM {PAYABLE} WHERE payee IS NOT NULL GROUP BY payee"""


def payee_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the amount due to each payee in a run, numbering payees by first appearance."""
    return statements.compute_payee_totals(payable_visits(spark, data_dir))


RENDERED_SUMMARY_SQL = f"""
WITH lines AS ({STATEMENT_LINES_SQL})
SELECT payee, line_no, * EXCLUDE (payee, line_no) FROM lines
UNION ALL BY NAME
SELECT payee, count(line_no) + 1 AS line_no, {sum_amount_sql("total")} AS total
FROM (SELECT DISTINCT payee FROM {PAYABLE} WHERE payee IS NOT NULL) LEFT JOIN lines USING (payee)
GROUP BY payee"""


def rendered_summary(
    spark: SparkSession, data_dir: str, run_date: dt.date = RUN_DATE
) -> DataFrame:
    """Write each statement workbook and read back the lines and footer of its summary sheet."""
    folder = new_temp_folder(spark, "statements")
    return read_summaries(
        documents.write_statements(payable_visits(spark, data_dir), folder, run_date)
    )


RENDERED_DETAIL_SQL = f"""
SELECT row_id, payee, row_number() OVER (PARTITION BY payee ORDER BY row_id) AS detail_no,
       site, study, service_type, service_month, participant_id, visit_label, fee
FROM {PAYABLE} WHERE payee IS NOT NULL"""


def rendered_detail(
    spark: SparkSession, data_dir: str, run_date: dt.date = RUN_DATE
) -> DataFrame:
    """Write each statement workbook and read back the visits on its detail sheet."""
    folder = new_temp_folder(spark, "statements")
    return read_details(
        documents.write_statements(payable_visits(spark, data_dir), folder, run_date)
    )


STATEMENT_WITH_FOOTER_SQL = f"""
SELECT payee, line_no + 1 AS sheet_row, IF(quantity IS NULL, 'footer', 'line') AS row_kind,
       IF(quantity IS NULL, (SELECT count(*) + 2 FROM {PAYABLE}), line_no + 1) AS original_row,
       {LINE_COLUMNS_SQL}, quantity, total
FROM ({RENDERED_SUMMARY_SQL})"""


def statement_with_footer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sheet row number of each line and footer in both the compact and legacy layouts."""
    return statements.build_summary_layout(payable_visits(spark, data_dir))


SUMMARY_MERGED_CELLS_SQL = f"""
SELECT payee, 'ABCDE'[width] AS sheet_column, min(line_no) + 1 AS first_row, max(line_no) + 1 AS last_row,
       leading_keys[width] AS cell_text
FROM (SELECT *, [payee, site, study, service_month, service_type][:width] AS leading_keys
      FROM (SELECT *, unnest([1, 2, 3, 4, 5]) AS width FROM ({STATEMENT_LINES_SQL})))
GROUP BY payee, width, leading_keys HAVING count(*) > 1"""


def summary_merged_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cell ranges that are merged vertically for repeated keys on each summary sheet."""
    return statements.compute_merged_cells(payable_visits(spark, data_dir))


STATEMENT_FILE_NAMES_SQL = f"""
SELECT *, count(*) OVER (PARTITION BY lower(file_name)) > 1 AS case_clash
FROM (SELECT payee, {FILE_NAME} AS file_name FROM ({PAYEE_TOTALS_SQL}))"""


def statement_file_names(
    spark: SparkSession, data_dir: str, run_date: dt.date = RUN_DATE
) -> DataFrame:
    """Build a sanitized file name for each statement and flag case-insensitive collisions."""
    return statements.build_file_names(payable_visits(spark, data_dir), run_date)


PAYMENT_NOTICE_SQL = f"""
SELECT generate_subscripts(lines, 1) AS line_no, unnest(lines) AS line_text
FROM (SELECT {list(NOTICE_OPENING)}
             || coalesce(list('Medico: ' || payee || '. Valor a ser pago: R$' || amount_due ORDER BY payee_no), [])
             || {list(NOTICE_CLOSING)} AS lines
      FROM ({PAYEE_TOTALS_SQL}))"""


def payment_notice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the payment notice for the finance office and return one row per line of text."""
    return documents.write_notice(
        payable_visits(spark, data_dir), new_temp_folder(spark, "notice")
    )


SITE_NOTICES_SQL = f"""
SELECT site, count(*) AS payees, {sum_amount_sql("due")} AS amount_due,
       array_to_string({list(NOTICE_OPENING)}
                       || list('Medico: ' || payee || '. Valor a ser pago: R$' || due ORDER BY first_row_id)
                       || {list(NOTICE_CLOSING)}, chr(10)) AS notice
FROM (SELECT site, payee, min(row_id) AS first_row_id, {sum_amount_sql()} AS due FROM {BILLED} GROUP BY site, payee)
GROUP BY site"""


def site_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a payment notice for each research site that pays its own doctors."""
    return documents.write_site_notices(
        payable_visits(spark, data_dir), new_temp_folder(spark, "site-notices")
    )


def mail_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bin-pack statements into mail batches of at most 500 visits without splitting any statement."""
    return mailing.assign_mail_batches(payable_visits(spark, data_dir))
