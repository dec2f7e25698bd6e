"""Queries on payees, their names and their tax identities."""

from pyspark.sql import DataFrame, SparkSession

from feewright.operators import names, registry
from feewright.plans.registry_upkeep import StoredRegistry
from feewright.queries.sql_terms import (
    AMOUNT_DUE,
    BILLED,
    IS_PAYABLE,
    PAYABLE,
    clean_id,
    sum_amount_sql,
)
from feewright.queries.statements import payable_visits
from feewright.schema import TAX_IDENTITY_COLUMNS
from feewright.sources.tables import read_ledger, read_registry, read_uploads
from feewright.storage.workspace import new_temp_folder

_CLEANED = f"""(SELECT *, {clean_id("person_tax_id", 11)} AS person, {clean_id("company_tax_id", 14)} AS company
    FROM doctor_registry)"""

PAYEE_REGISTRY_SQL = "SELECT registry_row, payee, person_tax_id, company_name, company_tax_id FROM doctor_registry"


def payee_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the registry columns needed for payment: each payee's name and tax identity."""
    return registry.select_tax_identities(read_registry(spark, data_dir))


ENRICHED_VISITS_SQL = f"""
SELECT row_id, registry_row, payee, site, study, service_month, fee, person_tax_id, company_name, company_tax_id
FROM {PAYABLE} JOIN doctor_registry USING (payee)"""


def enriched_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each payable visit to every tax identity registered under its doctor's name."""
    enriched = registry.enrich_visits(
        payable_visits(spark, data_dir), read_registry(spark, data_dir)
    )
    return enriched.select(
        "row_id",
        "registry_row",
        "payee",
        "site",
        "study",
        "service_month",
        "fee",
        *TAX_IDENTITY_COLUMNS,
    )


REGISTRY_COVERAGE_SQL = f"""
SELECT payee, IF(due.n IS NULL, 'idle', ['unregistered', 'registered', 'repeated'][least(coalesce(r.n, 0), 2) + 1])
           AS coverage,
       coalesce(due.n, 0) AS payable_rows, coalesce(r.n, 0) AS registrations,
       coalesce(owed, 0)::DECIMAL(28,2) AS amount_due, (amount_due * registrations)::DECIMAL(28,2) AS amount_if_joined
FROM (SELECT payee, count(*) AS n, {AMOUNT_DUE} AS owed FROM {PAYABLE} GROUP BY payee) due
FULL JOIN (SELECT payee, count(*) AS n FROM doctor_registry GROUP BY payee) r USING (payee)
WHERE payee IS NOT NULL"""


def registry_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which payees would have payments dropped or duplicated by an inner join with the registry."""
    return registry.compute_registry_coverage(
        payable_visits(spark, data_dir), read_registry(spark, data_dir)
    )


def _check_digit_sql(digits: str) -> str:
    weighted_digits = f"[reverse({digits})[i]::INTEGER * ((i - 1) % cycle + 2) FOR i IN range(1, length({digits}) + 1)]"
    return f"'00987654321'[(list_sum({weighted_digits}) % 11)::INTEGER + 1]"


REGISTRY_TAX_ID_CHECK_SQL = f"""
WITH ids AS (
    SELECT *, 'person' AS id_kind, person_tax_id AS typed, person AS clean_id, 99 AS cycle FROM {_CLEANED}
    UNION ALL SELECT *, 'company', company_tax_id, company, 8 FROM {_CLEANED})
SELECT registry_row, id_kind, clean_id, right(longer, 1) || {_check_digit_sql("longer")} AS expected_check,
       CASE WHEN typed IS NULL THEN 'missing' WHEN clean_id IS NULL THEN 'malformed'
            WHEN right(clean_id, 2) = expected_check THEN 'valid' ELSE 'wrong_check' END AS status,
       IF(clean_id IS NULL, NULL, count(DISTINCT payee) OVER (PARTITION BY id_kind, clean_id)) AS name_count
FROM (SELECT *, left(clean_id, -2) || {_check_digit_sql("left(clean_id, -2)")} AS longer FROM ids)"""


def registry_tax_id_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize the registry's tax IDs, validate their check digits and count the distinct names per ID."""
    return registry.check_tax_ids(read_registry(spark, data_dir))


def registry_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the uploaded workbooks into a stored registry and report the outcome for each doctor."""
    baseline = read_registry(spark, data_dir)
    stored_registry = StoredRegistry(spark, new_temp_folder(spark, "registry"))
    stored_registry.start(baseline)
    stored_registry.update(read_uploads(spark, data_dir))
    return stored_registry.compare(baseline)


PAYEE_NAME_VARIANTS_SQL = rf"""
SELECT payee, folded_name, first(payee) OVER (PARTITION BY folded_name ORDER BY row_count DESC, payee) AS main_spelling,
       row_count, payable_rows
FROM (SELECT payee, trim(regexp_replace(lower(strip_accents(payee)), '[\s\x{{A0}}]+', ' ', 'g')) AS folded_name,
             count(*) AS row_count, count(*) FILTER (WHERE {IS_PAYABLE}) AS payable_rows
      FROM visit_ledger WHERE payee IS NOT NULL GROUP BY payee)
QUALIFY count(*) OVER (PARTITION BY folded_name) > 1"""


def payee_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find payee names that differ only in case, accents or whitespace and so produce separate statements."""
    return names.spelling_variants(read_ledger(spark, data_dir))


def payee_name_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest the closest matching registered name for each unregistered payee."""
    return names.suggest_registered_names(
        payable_visits(spark, data_dir), read_registry(spark, data_dir)
    )


PAYEE_IDENTITY_GROUPS_SQL = f"""
WITH RECURSIVE ties AS (
    SELECT registry_row, unnest(['n' || payee, 'p' || person, 'c' || company]) AS tie FROM {_CLEANED}),
reach(registry_row, other) AS (
    SELECT registry_row, registry_row FROM doctor_registry
    UNION
    SELECT reach.registry_row, b.registry_row FROM reach JOIN ties a ON a.registry_row = other JOIN ties b USING (tie))
SELECT registry_row, group_id, count(*) OVER w AS group_rows, count(DISTINCT payee) OVER w AS group_names
FROM (SELECT registry_row, min(other) AS group_id FROM reach GROUP BY ALL) JOIN doctor_registry USING (registry_row)
WINDOW w AS (PARTITION BY group_id)"""


def payee_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group registrations into connected components linked by a shared name, personal tax ID or company tax ID."""
    return registry.build_identity_groups(read_registry(spark, data_dir))


COMPANY_PAYOUTS_SQL = f"""
SELECT IF(company IS NOT NULL, 'company', IF(person IS NOT NULL, 'person', 'unidentified')) AS recipient_kind,
       coalesce(company, person, payee) AS recipient,
       count(DISTINCT payee) AS payees, count(*) AS visit_count, {sum_amount_sql()} AS amount_due
FROM {BILLED}
LEFT JOIN (FROM {_CLEANED} QUALIFY registry_row = max(registry_row) OVER (PARTITION BY payee)) USING (payee)
GROUP BY ALL"""


def company_payouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute one payout per legal recipient without dropping or double-counting any payee."""
    return registry.compute_company_payouts(
        read_ledger(spark, data_dir), read_registry(spark, data_dir)
    )


ANNUAL_INCOME_BY_TAX_ID_SQL = f"""
SELECT payee, service_year, tax_id, count(*) AS visit_count, {sum_amount_sql()} AS amount
FROM (SELECT v.payee, year(performed_on)::INTEGER AS service_year, coalesce(company, person, 'unknown') AS tax_id, fee
      FROM visit_ledger v
      LEFT JOIN {_CLEANED} r ON r.payee = v.payee AND coalesce(registered_on, DATE '-infinity') <= performed_on
      WHERE sent = 'SIM' AND v.payee IS NOT NULL AND performed_on IS NOT NULL AND fee IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY registered_on DESC NULLS LAST, registry_row DESC) = 1)
GROUP BY ALL"""


def annual_income_by_tax_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum each doctor's fees per year, using the tax ID in effect as of each visit date."""
    return registry.compute_annual_income(
        read_ledger(spark, data_dir), read_registry(spark, data_dir)
    )
