"""Finance reports on studies, sites, payees and participants."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from feewright.operators import reports
from feewright.queries import RUN_DATE
from feewright.queries.sql_terms import (
    BILLED,
    EARNED,
    IS_PAYABLE,
    LEDGER,
    sum_amount_sql,
)
from feewright.sources.tables import read_ledger

STUDY_COST_ROLLUP_SQL = f"""
SELECT (3 - bit_count(grouping(study, site, service_month)))::INTEGER AS depth, study, site, service_month,
       count(*) AS visit_count, count(DISTINCT payee) AS payees,
       count(DISTINCT (study, participant_id)) FILTER (WHERE participant_id IS NOT NULL) AS participants,
       {sum_amount_sql()} AS amount, {sum_amount_sql(where="sent = 'SIM'")} AS amount_sent, {sum_amount_sql(where="sent = 'NAO'")} AS amount_due
FROM {EARNED} GROUP BY ROLLUP (study, site, service_month)"""


def study_cost_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up fees by study, site and month, split into amounts sent and amounts due."""
    return reports.study_cost_rollup(read_ledger(spark, data_dir))


SITE_STATUS_BY_MONTH_SQL = f"""
SELECT site, service_month, count(*) FILTER (WHERE sent = 'SIM') AS sent_rows,
       count(*) FILTER (WHERE {IS_PAYABLE}) AS payable_rows,
       count(*) FILTER (WHERE sent = 'NAO') - payable_rows AS unconfirmed_rows,
       count(*) - sent_rows - payable_rows - unconfirmed_rows AS unclear_rows,
       list(lag ORDER BY lag NULLS LAST)[(count(lag) + 1) // 2] AS median_lag,
       list(lag ORDER BY lag NULLS LAST)[(9 * count(lag) + 9) // 10] AS p90_lag
FROM (SELECT *, (entered_at::DATE - performed_on)::INTEGER AS lag FROM {LEDGER})
WHERE site IS NOT NULL AND performed_on IS NOT NULL GROUP BY site, service_month"""


def site_status_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return visit counts by payment status and the median and p90 entry lag, per site and month."""
    return reports.compute_site_status_by_month(read_ledger(spark, data_dir))


PAYABLE_AGING_SQL = f"""
SELECT payee, {sum_amount_sql(where="age < 0")} AS due_future, {sum_amount_sql(where="age BETWEEN 0 AND 30")} AS due_0_30,
       {sum_amount_sql(where="age BETWEEN 31 AND 90")} AS due_31_90, {sum_amount_sql(where="age BETWEEN 91 AND 365")} AS due_91_365,
       {sum_amount_sql(where="age > 365")} AS due_over_365, {sum_amount_sql()} AS amount_due, min(performed_on) AS oldest_visit
FROM (SELECT *, DATE '2023-05-02' - performed_on AS age FROM {BILLED}) GROUP BY payee"""


def payable_aging(
    spark: SparkSession, data_dir: str, run_date: dt.date = RUN_DATE
) -> DataFrame:
    """Split each payee's amount due into aging buckets by visit date to expose overlooked backlog."""
    return reports.compute_payable_aging(read_ledger(spark, data_dir), run_date)


PAYEE_MONTHLY_EARNINGS_SQL = f"""
WITH months AS (
    SELECT payee, service_month, date_trunc('month', performed_on) AS start,
           count(*) AS visit_count, {sum_amount_sql()} AS earned
    FROM {EARNED} GROUP BY ALL)
SELECT m.payee, m.service_month, m.visit_count, m.earned, coalesce(before.earned, 0)::DECIMAL(28,2) AS previous_month,
       (sum(m.earned) OVER (PARTITION BY m.payee, year(m.start) ORDER BY m.start))::DECIMAL(28,2) AS year_to_date
FROM months m LEFT JOIN months before ON before.payee = m.payee AND before.start = m.start - INTERVAL 1 MONTH"""


def payee_monthly_earnings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each payee's confirmed fees by month, with previous-month and year-to-date totals."""
    return reports.compute_monthly_earnings(read_ledger(spark, data_dir))


TOP_PAYEES_PER_STUDY_SQL = f"""
SELECT study, (row_number() OVER (PARTITION BY study ORDER BY earned DESC, payee))::INTEGER AS place, payee,
       visit_count, earned, earned::DOUBLE / nullif(sum(earned) OVER (PARTITION BY study), 0)::DOUBLE AS share
FROM (SELECT study, payee, count(*) AS visit_count, {sum_amount_sql()} AS earned FROM {EARNED} GROUP BY ALL)
QUALIFY place <= 5"""


def top_payees_per_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five highest-earning payees in each study, with their share of its fees."""
    return reports.get_top_payees(read_ledger(spark, data_dir))


FEE_PERIODS_SQL = f"""
WITH months AS (
    SELECT site, study, service_type, service_month, first(fee ORDER BY n DESC, fee) AS usual, sum(n) AS visits
    FROM (SELECT site, study, service_type, service_month, fee, count(*) AS n FROM {LEDGER}
          WHERE fee > 0 AND site || study || service_type || service_month IS NOT NULL GROUP BY ALL)
    GROUP BY ALL),
periods AS (
    SELECT site, study, service_type, min(service_month) AS first_month, max(service_month) AS last_month,
           usual AS fee, sum(visits)::BIGINT AS visit_count
    FROM (SELECT *, row_number() OVER (PARTITION BY site, study, service_type ORDER BY service_month)
                  - row_number() OVER (PARTITION BY site, study, service_type, usual ORDER BY service_month) AS island
          FROM months)
    GROUP BY site, study, service_type, usual, island)
SELECT * EXCLUDE (visit_count),
       lag(fee) OVER (PARTITION BY site, study, service_type ORDER BY first_month) AS previous_fee, visit_count
FROM periods"""


def fee_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer a fee schedule from the ledger: periods in which a service's most common monthly fee was unchanged."""
    return reports.infer_fee_periods(read_ledger(spark, data_dir))


PARTICIPANT_COST_TIMELINE_SQL = f"""
SELECT study, participant_id, performed_on, row_number() OVER w AS day_no,
       (performed_on - lag(performed_on) OVER w)::INTEGER AS gap_days,
       coalesce(string_agg(service_type, ', ' ORDER BY row_id), '') AS services,
       {sum_amount_sql()} AS day_cost, (sum(day_cost) OVER w)::DECIMAL(28,2) AS cost_to_date
FROM visit_ledger WHERE confirmed = 'SIM' AND study || participant_id || performed_on IS NOT NULL
GROUP BY study, participant_id, performed_on
WINDOW w AS (PARTITION BY study, participant_id ORDER BY performed_on)"""


def participant_cost_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each trial participant's visit dates, with days between visits, services and cumulative fees."""
    return reports.participant_timeline(read_ledger(spark, data_dir))


LATE_ENTRY_ACCRUAL_SQL = f"""
WITH visits AS (
    SELECT site, service_month, fee, date_diff('month', performed_on, DATE '2023-04-01') AS age,
           greatest(date_diff('month', performed_on, entered_at::DATE), 0) AS delay
    FROM {LEDGER} WHERE site IS NOT NULL AND fee > 0 AND performed_on < '2023-05-01' AND entered_at < '2023-05-01'),
factors AS (
    SELECT site, d, coalesce(sum(fee) FILTER (WHERE delay <= d + 1) / sum(fee) FILTER (WHERE delay <= d), 1) AS factor
    FROM (SELECT *, unnest(range(12)) AS d FROM visits) WHERE age > d GROUP BY ALL)
SELECT m.site, service_month, booked, booked * coalesce(product(factor), 1) AS expected_total
FROM (SELECT site, service_month, age, {sum_amount_sql()} AS booked FROM visits GROUP BY ALL) m
LEFT JOIN factors f ON f.site = m.site AND d >= age GROUP BY m.site, service_month, booked"""


def late_entry_accrual(
    spark: SparkSession, data_dir: str, run_date: dt.date = RUN_DATE
) -> DataFrame:
    """Estimate total fees per site and month, including visits performed but not yet entered."""
    return reports.estimate_late_entry_accrual(
        read_ledger(spark, data_dir), cut_off=run_date.replace(day=1)
    )
