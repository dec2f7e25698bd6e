"""End-to-end payment runs. Each query publishes its archives, then reads them back to report on their contents."""

import datetime as dt
import functools
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feewright.conventions import ARCHIVE_FILE, NOTICE_FILE
from feewright.functions.money import sum_amount
from feewright.functions.text import strip_part_suffix, parse_statement_payee
from feewright.operators.edits import apply_edits, get_latest_edits
from feewright.plans.payment_book import PaymentBook
from feewright.plans.payment_run import (
    RunOptions,
    pay_each_upload,
    pay_folder,
    pay_in_shards,
    pay_ledger,
    pay_raw_visits,
    get_repair_log,
)
from feewright.plans.reconciliation import reconcile
from feewright.queries import RUN_DATE
from feewright.queries.sql_terms import (
    AMOUNT_DUE,
    EDITED_LEDGER,
    FILE_NAME,
    IS_COMPLETE,
    IS_PAYABLE,
    LINE_COLUMNS_SQL,
    LINE_COUNT,
    MONTH,
    PAYABLE,
    SHEET_COLUMNS_SQL,
    sum_amount_sql,
)
from feewright.schema import AMOUNT
from feewright.sources.archives import inspect_files, read_members
from feewright.sources.statements import read_details
from feewright.sources.tables import (
    read_edits,
    read_ledger,
    read_raw_visits,
    read_uploads,
    table_path,
)
from feewright.sources.uploads import export_folder
from feewright.storage.workspace import (
    prepare_skew_join_lookup,
    new_temp_folder,
    materialize_to_parquet,
)

SHARDS = 16
CYCLE_DATES = (RUN_DATE, dt.date(2023, 6, 1), dt.date(2023, 7, 1))


def payment_run(
    spark: SparkSession, data_dir: str, run_date: dt.date = RUN_DATE
) -> DataFrame:
    """Process the folder of uploaded workbooks as one payment run and list the statements in its archive."""
    uploads_dir = export_folder(
        read_uploads(spark, data_dir), new_temp_folder(spark, "uploads")
    )
    archive = pay_folder(spark, uploads_dir, new_temp_folder(spark, "run"), run_date)
    statements = read_members(archive).filter("payee IS NOT NULL")
    return statements.select(
        "payee", "member_no", "file_name", "detail_rows", "line_count", "amount_due"
    )


PAYMENT_RUN_FROM_LEDGER_SQL = f"""
WITH statements AS (
    SELECT row_number() OVER (ORDER BY min(row_id)) AS member_no, payee, count(*) AS detail_rows,
           {LINE_COUNT} AS line_count, {AMOUNT_DUE} AS amount_due
    FROM {PAYABLE} WHERE payee IS NOT NULL GROUP BY payee)
SELECT member_no, {FILE_NAME} AS file_name, payee, detail_rows, line_count, amount_due FROM statements
UNION ALL
SELECT count(*) + 1, 'Texto_para_email.txt', NULL, NULL, NULL, {sum_amount_sql("amount_due")} FROM statements"""


def payment_run_from_ledger(
    spark: SparkSession, data_dir: str, run_date: dt.date = RUN_DATE
) -> DataFrame:
    """Run payments for the ledger table and list the archive members."""
    archive = pay_ledger(
        _read_ledger_with_file_schema(spark, data_dir),
        new_temp_folder(spark, "run"),
        run_date,
    )
    return read_members(archive).drop("run_id", "first_row_id")


def payment_run_per_upload(
    spark: SparkSession, data_dir: str, run_date: dt.date = RUN_DATE
) -> DataFrame:
    """Process each upload as a separate payment run and return its archive summary or failure reason."""
    run_log = pay_each_upload(
        read_uploads(spark, data_dir), new_temp_folder(spark, "runs"), run_date
    )
    archive_summaries = (
        read_members(run_log.filter("location IS NOT NULL"))
        .groupBy("run_id")
        .agg(
            F.count("*").alias("members"),
            F.coalesce(F.sum("detail_rows"), F.lit(0)).alias("detail_rows"),
            sum_amount("amount_due", where=F.isnotnull("payee")).alias("amount_due"),
        )
    )
    return (
        run_log.select("run_id", "workbook_id", "status", "failed_row")
        .join(archive_summaries, "run_id", "left")
        .drop("run_id")
    )


def payment_run_sharded(
    spark: SparkSession, data_dir: str, run_date: dt.date = RUN_DATE
) -> DataFrame:
    """Run payments for the ledger in 16 shards, stopping halfway and resuming, and list all statements."""
    ledger = _read_ledger_with_file_schema(spark, data_dir)
    output_dir = new_temp_folder(spark, "run")
    pay_in_shards(ledger, output_dir, run_date, SHARDS, at_most=SHARDS // 2)
    manifest = pay_in_shards(ledger, output_dir, run_date, SHARDS)
    statements = read_members(manifest).filter("payee IS NOT NULL")
    return statements.selectExpr(
        "payee", "int(run_id) AS bundle_id", "first_row_id", "detail_rows", "amount_due"
    )


def repaired_payment_run(
    spark: SparkSession, data_dir: str, run_date: dt.date = RUN_DATE
) -> DataFrame:
    """Run payments for raw rows, repairing free-form dates and fees, and list the visits in the archive."""
    output_dir = new_temp_folder(spark, "run")
    archive = pay_raw_visits(
        read_raw_visits(spark, data_dir), output_dir, run_date, RunOptions(repair=True)
    )
    files = materialize_to_parquet(
        inspect_files(archive).filter(F.col("file_name") != NOTICE_FILE)
    )
    payee = parse_statement_payee(strip_part_suffix(F.col("file_name"))).alias("payee")
    footer_amounts = prepare_skew_join_lookup(
        files.groupBy(payee).agg(sum_amount("amount_due").alias("amount_due"))
    )
    repairs = get_repair_log(spark, output_dir).read().select("row_id", "repaired")
    visits = (
        read_details(files)
        .join(repairs, "row_id", "left")
        .join(footer_amounts, "payee")
        .fillna("none", ["repaired"])
    )
    return visits.select(
        "row_id", "payee", "service_month", "fee", "repaired", "amount_due"
    )


MONTHLY_PAYMENT_CYCLE_SQL = f"""
WITH states AS (
    SELECT *, unnest({[day.isoformat() for day in CYCLE_DATES]})::DATE AS run_date
    FROM (SELECT row_id, {SHEET_COLUMNS_SQL} FROM visit_ledger UNION ALL BY NAME SELECT * FROM ledger_edits)),
ledgers AS (
    SELECT * FROM states WHERE edited_at IS NULL OR edited_at < run_date
    QUALIFY row_number() OVER (PARTITION BY run_date, row_id ORDER BY edited_at DESC NULLS LAST, edit_id DESC) = 1),
taken AS (
    SELECT * FROM ledgers WHERE edit_kind IS DISTINCT FROM 'delete' AND {IS_PAYABLE} AND payee IS NOT NULL
    QUALIFY run_date <= coalesce(min(run_date) FILTER (WHERE {IS_COMPLETE}) OVER (PARTITION BY row_id), run_date)),
statements AS (
    SELECT run_date, payee, row_number() OVER (PARTITION BY run_date ORDER BY min(row_id)) AS member_no,
           count(*) AS detail_rows, {AMOUNT_DUE} AS amount_due, count(*) FILTER (WHERE {IS_COMPLETE}) AS paid_rows
    FROM taken GROUP BY run_date, payee)
SELECT *, (sum(amount_due) OVER (PARTITION BY payee ORDER BY run_date))::DECIMAL(28,2) AS paid_to_date
FROM statements"""


def monthly_payment_cycle(
    spark: SparkSession, data_dir: str, run_dates: Sequence[dt.date] = CYCLE_DATES
) -> DataFrame:
    """Merge edits, run payments and close each month, then list each run's statements with its recorded payments."""
    book = PaymentBook(spark, new_temp_folder(spark, "book"))
    edits = read_edits(spark, data_dir)
    archives = []
    book.add_rows(read_ledger(spark, data_dir))
    for run_date in run_dates:
        book.merge(edits.filter(F.col("edited_at").cast("date") < run_date))
        archives.append(
            book.run(run_date).withColumn("run_id", F.unix_date(F.lit(run_date)))
        )
    statements = read_members(functools.reduce(DataFrame.union, archives)).filter(
        "payee IS NOT NULL"
    )
    statements = statements.withColumn("run_date", F.date_from_unix_date("run_id"))
    joined = statements.join(
        book.payments.read(), ["run_date", "payee"], "left"
    ).fillna(0, ["visit_count", "amount"])
    paid_to_date = (
        F.sum("amount")
        .over(Window.partitionBy("payee").orderBy("run_date"))
        .cast(AMOUNT)
    )
    archive_columns = ["run_date", "payee", "member_no", "detail_rows", "amount_due"]
    return joined.select(
        *archive_columns,
        F.col("visit_count").alias("paid_rows"),
        paid_to_date.alias("paid_to_date"),
    )


ARCHIVE_RECONCILIATION_SQL = f"""
WITH visits AS (
    SELECT *, {MONTH} AS service_month, ({LINE_COLUMNS_SQL}, participant_id, visit_label) AS shown,
           IF({IS_COMPLETE}, fee, 0) AS paid
    FROM (SELECT *, false AS is_new FROM visit_ledger UNION ALL BY NAME SELECT *, true AS is_new FROM {EDITED_LEDGER})
    WHERE {IS_PAYABLE} AND payee IS NOT NULL),
payees AS (
    SELECT payee, sum(o.paid)::DECIMAL(28,2) AS footer_amount, {sum_amount_sql("n.paid")} AS ledger_amount, count(n.paid) AS due,
           count(*) - count(o.paid) AS rows_added, count(*) - count(n.paid) AS rows_removed,
           count(o.paid + n.paid) FILTER (WHERE o.shown IS DISTINCT FROM n.shown) AS rows_changed
    FROM (FROM visits WHERE NOT is_new) o FULL JOIN (FROM visits WHERE is_new) n USING (payee, row_id) GROUP BY payee)
SELECT payee,
       CASE WHEN footer_amount IS NULL THEN 'missing' WHEN due = 0 THEN 'not_due'
            WHEN footer_amount != ledger_amount THEN 'amount_differs'
            WHEN rows_added + rows_removed + rows_changed > 0 THEN 'detail_differs' ELSE 'agrees' END AS status,
       footer_amount, footer_amount AS notice_amount, ledger_amount,
       (ledger_amount - coalesce(footer_amount, 0))::DECIMAL(28,2) AS difference, rows_added, rows_removed, rows_changed
FROM payees"""


def archive_reconciliation(
    spark: SparkSession, data_dir: str, run_date: dt.date = RUN_DATE
) -> DataFrame:
    """Publish the ledger's archive and reconcile it per payee with the edited ledger."""
    ledger = read_ledger(spark, data_dir)
    output_dir = new_temp_folder(spark, "run")
    pay_ledger(ledger, output_dir, run_date)
    edited_ledger = apply_edits(
        ledger, prepare_skew_join_lookup(get_latest_edits(read_edits(spark, data_dir)))
    )
    return reconcile(
        f"{output_dir}/{ARCHIVE_FILE}",
        edited_ledger,
        new_temp_folder(spark, "reconciliation"),
    )


def _read_ledger_with_file_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ledger with the schema inferred from its files, so the run's validation can detect missing columns."""
    return spark.read.parquet(table_path(data_dir, "visit_ledger"))
