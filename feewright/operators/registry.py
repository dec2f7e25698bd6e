"""Resolve payee tax identities from the registry.

The exact payee name is the only join key between the ledger and the registry. A name may be missing or
duplicated in the registry, so payments are never computed from a direct join.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feewright.functions.flags import all_not_null, is_billed, is_sent
from feewright.functions.money import sum_amount, multiply_fee
from feewright.functions.tax_ids import (
    compute_check_digits,
    clean_company_tax_id,
    clean_person_tax_id,
)
from feewright.operators.components import connected_components
from feewright.operators.statements import compute_amounts_due
from feewright.schema import TAX_IDENTITY_COLUMNS
from feewright.storage.workspace import prepare_skew_join_lookup, pin


def select_tax_identities(registry: DataFrame) -> DataFrame:
    """Select only the row ID, payee name and tax identity columns of each registration."""
    return registry.select("registry_row", "payee", *TAX_IDENTITY_COLUMNS)


def enrich_visits(visits: DataFrame, registry: DataFrame) -> DataFrame:
    """Join each visit to every registration of its payee.

    The join can drop or duplicate visits, so do not sum the result. See `compute_registry_coverage`.
    """
    return visits.join(select_tax_identities(registry), "payee")


def get_latest_registrations(registry: DataFrame) -> DataFrame:
    """Return the most recently added tax identity for each payee."""
    latest = F.max_by(F.struct(*TAX_IDENTITY_COLUMNS), "registry_row").alias("latest")
    return (
        registry.filter(F.isnotnull("payee"))
        .groupBy("payee")
        .agg(latest)
        .select("payee", "latest.*")
    )


def compute_registry_coverage(visits: DataFrame, registry: DataFrame) -> DataFrame:
    """Return each payee's coverage status, amount due, and the amount a direct join on name would pay."""
    registration_counts = (
        registry.filter(F.isnotnull("payee"))
        .groupBy("payee")
        .agg(F.count("*").alias("registrations"))
    )
    payees = (
        compute_amounts_due(visits).join(registration_counts, "payee", "full").fillna(0)
    )
    coverage_status = F.expr(
        """
        CASE WHEN payable_rows = 0 THEN 'idle' WHEN registrations = 0 THEN 'unregistered'
             WHEN registrations = 1 THEN 'registered' ELSE 'repeated' END AS coverage"""
    )
    amount_if_joined = multiply_fee("amount_due", "registrations").alias(
        "amount_if_joined"
    )
    return payees.select(
        "payee",
        coverage_status,
        "payable_rows",
        "registrations",
        "amount_due",
        amount_if_joined,
    )


def check_tax_ids(registry: DataFrame) -> DataFrame:
    """Clean and validate each registration's person and company tax IDs, and count the distinct payees per ID."""
    clean_ids = {"person": clean_person_tax_id(), "company": clean_company_tax_id()}
    id_structs = [
        F.struct(
            F.lit(kind).alias("id_kind"),
            F.col(f"{kind}_tax_id").alias("typed"),
            clean_id.alias("clean_id"),
        )
        for kind, clean_id in clean_ids.items()
    ]
    tax_ids = registry.select("registry_row", "payee", F.inline(F.array(*id_structs)))
    name_counts = prepare_skew_join_lookup(
        tax_ids.groupBy("id_kind", "clean_id").agg(
            F.count_distinct("payee").alias("name_count")
        )
    )
    with_check_digits = tax_ids.withColumn(
        "expected_check", compute_check_digits(F.col("clean_id"))
    )
    return with_check_digits.join(
        name_counts, ["id_kind", "clean_id"], "left"
    ).selectExpr(
        "registry_row",
        "id_kind",
        "clean_id",
        "expected_check",
        """CASE WHEN typed IS NULL THEN 'missing' WHEN clean_id IS NULL THEN 'malformed'
                WHEN endswith(clean_id, expected_check) THEN 'valid' ELSE 'wrong_check' END AS status""",
        "name_count",
    )


def build_identity_groups(registry: DataFrame) -> DataFrame:
    """Group registrations linked, directly or transitively, by a shared name, person tax ID or company tax ID."""
    match_keys = registry.select(
        "registry_row",
        F.posexplode(F.array("payee", clean_person_tax_id(), clean_company_tax_id())),
    )
    match_keys = match_keys.toDF("registry_row", "kind", "value").filter(
        "value IS NOT NULL"
    )
    # Link each row to the first row with the same match key, so the edge count is linear rather than quadratic.
    hubs = match_keys.groupBy("kind", "value").agg(
        F.min("registry_row").alias("hub"), F.count("*").alias("holders")
    )
    edges = match_keys.join(
        prepare_skew_join_lookup(hubs.filter("holders > 1")), ["kind", "value"]
    ).select("registry_row", "hub")
    components = connected_components(edges).withColumnRenamed("node", "registry_row")

    labelled = registry.join(components, "registry_row", "left")
    labelled = pin(
        labelled.selectExpr(
            "registry_row", "payee", "coalesce(component, registry_row) AS component"
        )
    )
    groups = labelled.groupBy("component").agg(
        F.min("registry_row").alias("group_id"),
        F.count("*").alias("group_rows"),
        F.count_distinct("payee").alias("group_names"),
    )
    members = labelled.join(prepare_skew_join_lookup(groups), "component")
    return members.select("registry_row", "group_id", "group_rows", "group_names")


def compute_company_payouts(ledger: DataFrame, registry: DataFrame) -> DataFrame:
    """Aggregate one payout per recipient, keyed by company tax ID with fallback to person tax ID, then payee name."""
    amounts_due = (
        ledger.filter(is_billed())
        .groupBy("payee")
        .agg(F.count("*").alias("visits"), F.sum("fee").alias("fee"))
    )
    tax_ids = get_latest_registrations(registry).select(
        "payee",
        clean_company_tax_id().alias("company"),
        clean_person_tax_id().alias("person"),
    )
    kind = (
        F.when(F.isnotnull("company"), "company")
        .when(F.isnotnull("person"), "person")
        .otherwise("unidentified")
    )
    return (
        amounts_due.join(tax_ids, "payee", "left")
        .groupBy(
            kind.alias("recipient_kind"),
            F.coalesce("company", "person", "payee").alias("recipient"),
        )
        .agg(
            F.count("*").alias("payees"),
            F.sum("visits").alias("visit_count"),
            sum_amount().alias("amount_due"),
        )
    )


def compute_annual_income(ledger: DataFrame, registry: DataFrame) -> DataFrame:
    """Sum the fees sent for payment by payee, year and the tax ID in effect on each visit date.

    This is an as-of join. Both sides are pre-aggregated to one row per payee and day, so each payee's
    window partition is bounded by the number of days rather than the number of input rows.
    """
    unknown = F.lit("unknown")
    tax_id_changes = (
        registry.filter(F.isnotnull("payee"))
        .groupBy("payee", F.col("registered_on").alias("day"))
        .agg(
            F.max_by(
                F.coalesce(clean_company_tax_id(), clean_person_tax_id(), unknown),
                "registry_row",
            ).alias("tax_id")
        )
    )
    # The tax ID is constant from a payee's last change on, so capping dates there leaves most payees one row per year.
    # Join on a hash: after a join on the name, Spark would keep a hot payee in one task for the next aggregation.
    name_hash = F.xxhash64("payee").alias("name_hash")
    last_changes = prepare_skew_join_lookup(
        registry.groupBy(name_hash).agg(F.max("registered_on").alias("last_change"))
    )
    as_of_date = F.when(
        F.isnotnull("last_change"), F.least("performed_on", "last_change")
    )
    visits = (
        ledger.filter(is_sent() & all_not_null("payee", "performed_on", "fee"))
        .select("*", name_hash)
        .join(last_changes, "name_hash", "left")
        .groupBy(
            "payee",
            as_of_date.alias("day"),
            F.year("performed_on").alias("service_year"),
        )
        .agg(F.count("*").alias("visits"), F.sum("fee").alias("fee"))
    )
    # Change rows have a null service_year, so they sort before visits on the same day.
    as_of_window = (
        Window.partitionBy("payee")
        .orderBy("day", "service_year")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    timeline = tax_id_changes.unionByName(visits, allowMissingColumns=True)
    return (
        timeline.withColumn(
            "tax_id",
            F.coalesce(F.last("tax_id", ignorenulls=True).over(as_of_window), unknown),
        )
        .filter("visits IS NOT NULL")
        .groupBy("payee", "service_year", "tax_id")
        .agg(F.sum("visits").alias("visit_count"), sum_amount().alias("amount"))
    )
