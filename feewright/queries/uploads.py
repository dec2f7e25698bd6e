"""Validation, ingestion and comparison of uploaded workbooks and manually entered rows."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feewright.functions.dates import format_month
from feewright.functions.flags import is_payable
from feewright.operators import repair, workbooks
from feewright.operators.ledger import parse_dates
from feewright.plans import ingest
from feewright.queries import RUN_DATE
from feewright.queries.sql_terms import IS_PAYABLE, MONTH, parse_dates_sql
from feewright.sources.tables import read_raw_visits, read_uploads
from feewright.sources.uploads import export_folder, read_current_visits, read_visits
from feewright.storage.workspace import new_temp_folder


def workbook_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each upload for the required sheets and headers, and identify the current version of each path."""
    return ingest.validate_uploads(
        read_uploads(spark, data_dir), new_temp_folder(spark, "validation")
    )


def ingested_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest visits from all valid workbooks into one table, recording the source of each row."""
    folder = export_folder(
        read_uploads(spark, data_dir), new_temp_folder(spark, "uploads")
    )
    return ingest.ingest_visits(spark, folder, new_temp_folder(spark, "ingest"))


def ingested_payees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest payee names and tax identities from the registry sheets of all valid workbooks."""
    folder = export_folder(
        read_uploads(spark, data_dir), new_temp_folder(spark, "uploads")
    )
    return ingest.ingest_payees(spark, folder, new_temp_folder(spark, "ingest"))


def workbook_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load uploads in two batches, keeping the latest valid version per path, and summarize the landing table."""
    uploads = read_uploads(spark, data_dir)
    landing = ingest.WorkbookLanding(spark, new_temp_folder(spark, "landing"))
    in_first_batch = F.xxhash64("workbook_id") < 0
    landing.load(uploads.filter(in_first_batch))
    landing.load(uploads.filter(~in_first_batch))
    return landing.summary()


def workbook_version_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diff consecutive workbook versions, reporting unchanged, added and removed rows and the change in payable fees."""
    parsed = read_visits(read_uploads(spark, data_dir))
    return workbooks.diff_versions(parsed.accepted, parsed.rows)


def overlapping_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find near-duplicate current workbooks, whose shared visits would be paid twice by a run over the folder."""
    return workbooks.find_overlaps(
        read_current_visits(read_uploads(spark, data_dir)).rows
    )


PARSED_VISIT_DATES_SQL = f"""
SELECT row_id, reading, performed_on, {MONTH} AS service_month
FROM {parse_dates_sql("raw_visits")} WHERE {IS_PAYABLE}"""


def parsed_visit_dates(
    spark: SparkSession, data_dir: str, day_first: bool = False, strict: bool = False
) -> DataFrame:
    """Parse each payable visit's raw date string and derive its service month."""
    parsed = parse_dates(
        read_raw_visits(spark, data_dir).filter(is_payable()), day_first, strict
    )
    return parsed.select(
        "row_id", "reading", "performed_on", format_month().alias("service_month")
    )


RAW_VISIT_LANDING_SQL = rf"""
SELECT row_id, IF(reason IS NULL, 'ledger', 'quarantine') AS destination, reason, performed_on, fee
FROM (SELECT *, trim(fee_text, ' ') AS digits,
             CASE WHEN regexp_full_match(digits, '-?\d{{1,15}}(\.\d+)?') THEN digits::DECIMAL(18,2) END AS fee,
             'bad_' || nullif(concat_ws('_and_', IF(reading = 'unreadable', 'date', NULL),
                                        IF(digits != '' AND fee IS NULL, 'fee', NULL)), '') AS reason
      FROM {parse_dates_sql("raw_visits")})"""


def raw_visit_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route raw visits to the ledger table or to quarantine and return each row's destination."""
    landing = ingest.RawVisitLanding(spark, new_temp_folder(spark, "landing"))
    landing.load(read_raw_visits(spark, data_dir))
    return landing.destinations()


AMBIGUOUS_DATE_IMPACT_SQL = f"""
SELECT payee, strftime(day, '%Y-%m') AS service_month,
       count(*) FILTER (WHERE way = 1) AS rows_month_first, count(*) FILTER (WHERE way = 2) AS rows_day_first
FROM (SELECT payee, unnest([1, 2]) AS way, unnest([performed_on, coalesce(day_first, performed_on)]) AS day
      FROM {parse_dates_sql("raw_visits")} WHERE {IS_PAYABLE} AND payee IS NOT NULL AND performed_on IS NOT NULL)
GROUP BY ALL HAVING rows_month_first != rows_day_first"""


def ambiguous_date_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the statement months whose row counts would change if slash-separated dates were parsed day-first."""
    return repair.compute_ambiguous_date_impact(read_raw_visits(spark, data_dir))


def free_form_date_recovery(
    spark: SparkSession, data_dir: str, run_date: dt.date = RUN_DATE
) -> DataFrame:
    """Suggest dates for rows with unparseable date strings so they can be released from quarantine."""
    return repair.recover_dates(read_raw_visits(spark, data_dir), run_date)


def free_form_fee_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest fees for rows entered with a currency symbol, a decimal comma or thousands separators."""
    return repair.recover_fees(read_raw_visits(spark, data_dir))
