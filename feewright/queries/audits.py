"""Data quality checks to run before a payment run."""

from pyspark.sql import DataFrame, SparkSession

from feewright.operators import audits
from feewright.queries.sql_terms import (
    BILLED,
    IS_COMPLETE,
    IS_PAYABLE,
    LEDGER,
    PAYABLE,
    sum_amount_sql,
)
from feewright.schema import BILLING_COLUMNS, SHEET_COLUMNS
from feewright.sources.tables import read_ledger

UNPAID_PAYABLE_VISITS_SQL = f"""
SELECT row_id, payee, fee,
       concat_ws(', ', {", ".join(f"IF({name} IS NULL, '{name}', NULL)" for name in BILLING_COLUMNS)}) AS missing,
       coalesce(payee IN (SELECT payee FROM {BILLED}), false) AS payee_has_lines
FROM {PAYABLE} WHERE NOT {IS_COMPLETE}"""


def unpaid_payable_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find payable visits that are excluded from all totals because a billing column is null."""
    return audits.unpaid_payable_visits(read_ledger(spark, data_dir))


FLAG_NEAR_MISSES_SQL = rf"""
SELECT row_id, payee, fee, sent, confirmed,
       CASE WHEN confirmed = 'SIM' THEN 'sent' WHEN sent = 'NAO' THEN 'confirmed' ELSE 'both' END AS misspelt
FROM visit_ledger
WHERE regexp_full_match(upper(strip_accents(sent)), '\s*NAO\s*')
  AND regexp_full_match(upper(strip_accents(confirmed)), '\s*SIM\s*') AND NOT {IS_PAYABLE}"""


def flag_near_misses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find visits that go unpaid only because of the case, accents or whitespace in a flag."""
    return audits.flag_near_misses(read_ledger(spark, data_dir))


DUPLICATE_VISITS_SQL = f"""
SELECT min(row_id) AS first_row_id, payee, performed_on, fee, count(*) AS copies,
       string_agg(row_id::VARCHAR, ', ' ORDER BY row_id) AS row_ids, (sum(fee) - fee)::DECIMAL(28,2) AS excess
FROM {BILLED}
GROUP BY payee, site, study, service_type, performed_on, participant_id, visit_label, fee HAVING copies > 1"""


def duplicate_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate visits that the run would pay more than once, and the resulting overpayment."""
    return audits.duplicate_visits(read_ledger(spark, data_dir))


REBILLED_VISITS_SQL = f"""
SELECT p.row_id, s.row_id AS sent_row_id, count(*) OVER (PARTITION BY p.row_id) AS matches,
       (p.performed_on - s.performed_on)::INTEGER AS days_apart, coalesce(p.payee = s.payee, false) AS same_payee, p.fee
FROM {PAYABLE} p JOIN visit_ledger s USING (study, participant_id, visit_label, service_type)
WHERE s.sent = 'SIM' AND abs(p.performed_on - s.performed_on) <= 7
QUALIFY row_number() OVER (PARTITION BY p.row_id ORDER BY abs(days_apart), s.row_id) = 1"""


def rebilled_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find payable visits that match an already sent visit performed within 7 days, regardless of payee."""
    return audits.rebilled_visits(read_ledger(spark, data_dir))


FEE_DEVIATIONS_SQL = f"""
WITH groups AS (
    SELECT site, study, service_type, service_month, fee AS usual_fee,
           (sum(count(*)) OVER (PARTITION BY site, study, service_type, service_month))::BIGINT AS group_rows
    FROM {LEDGER} WHERE fee IS NOT NULL GROUP BY site, study, service_type, service_month, fee
    QUALIFY group_rows >= 3 AND 2 * count(*) > group_rows)
SELECT row_id, payee, fee, usual_fee, group_rows, (fee::DECIMAL(28,2) - usual_fee)::DECIMAL(28,2) AS difference
FROM {PAYABLE} JOIN groups USING (site, study, service_type, service_month) WHERE fee != usual_fee"""


def fee_deviations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find payable visits whose fee differs from the majority fee for their site, study, service and month."""
    return audits.fee_deviations(read_ledger(spark, data_dir))


PAYEE_CROWDED_DAYS_SQL = f"""
SELECT payee, performed_on, count(DISTINCT site) AS sites,
       count(DISTINCT (study, participant_id)) FILTER (WHERE study || participant_id IS NOT NULL) AS participants,
       count(*) AS row_count, {sum_amount_sql(where=IS_PAYABLE)} AS payable_fees
FROM visit_ledger WHERE payee IS NOT NULL AND performed_on IS NOT NULL
GROUP BY ALL HAVING sites > 2 OR participants > 12"""


def payee_crowded_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days on which a payee has visits at more than 2 sites or with more than 12 participants."""
    return audits.crowded_days(read_ledger(spark, data_dir))


AUDIT_SAMPLE_SQL = f"""
SELECT *, (((running_total * 100)::HUGEINT + 250000) // 500000
           - (((running_total - fee) * 100)::HUGEINT + 250000) // 500000)::BIGINT AS hits
FROM (SELECT row_id, payee, fee, (sum(fee) OVER (ORDER BY row_id))::DECIMAL(28,2) AS running_total
      FROM {BILLED} WHERE fee > 0)
WHERE hits > 0"""


def audit_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a deterministic monetary unit sample with one selection per R$ 5,000 billed, favoring large fees."""
    return audits.monetary_unit_sample(read_ledger(spark, data_dir))


LEDGER_PROFILE_SQL = " UNION ALL ".join(
    f"""
SELECT '{name}' AS column_name, coalesce(sum(n) FILTER (WHERE v IS NULL), 0)::BIGINT AS null_rows,
       count(v) AS distinct_values,
       coalesce(sum(n) FILTER (WHERE v LIKE ' %' OR v LIKE '% '), 0)::BIGINT AS padded_rows,
       max(length(v)) AS max_length, first(v ORDER BY n DESC, v) FILTER (WHERE v IS NOT NULL) AS top_value,
       coalesce(max(n) FILTER (WHERE v IS NOT NULL), 0) AS top_rows
FROM (SELECT {name}::VARCHAR AS v, count(*) AS n FROM visit_ledger GROUP BY v)"""
    for name in SHEET_COLUMNS
)


def ledger_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each sheet column: null, distinct and padded value counts, maximum length and most frequent value."""
    return audits.profile_columns(read_ledger(spark, data_dir))
