"""Apply a change data capture (CDC) feed of ledger edits.

Each edit contains the full after-image of a row. A row's edits are ordered by `edited_at`, then `edit_id`,
and the latest one wins, so late or duplicate deliveries do not affect the result.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feewright.functions.flags import is_sent
from feewright.operators.ledger import payable_visits
from feewright.operators.ordering import build_skew_splitter
from feewright.schema import AMOUNT, DETAIL_COLUMNS, FEE, LEDGER_COLUMNS

# Columns tracked in the audit trail, in addition to whether the row exists.
TRACKED_COLUMNS = ("payee", "fee", "sent", "confirmed")


def is_delete() -> Column:
    return F.expr("edit_kind = 'delete'")


def to_baseline_edits(ledger: DataFrame) -> DataFrame:
    """Convert the ledger's sheet columns to baseline edits that sort before any real edit."""
    placeholder_columns = [
        "CAST(NULL AS long) AS edit_id",
        "CAST(NULL AS timestamp_ntz) AS edited_at",
        "'' AS edit_kind",
    ]
    return ledger.selectExpr(*LEDGER_COLUMNS, *placeholder_columns)


def get_latest_edits(edits: DataFrame) -> DataFrame:
    """Return the latest edit for each `row_id`."""
    latest = F.max_by(F.struct(*edits.columns), F.struct("edited_at", "edit_id"))
    # Selecting the grouping column directly preserves partitioning, so a join on it avoids a second shuffle.
    columns = (
        name if name == "row_id" else F.col("edit")[name].alias(name)
        for name in edits.columns
    )
    return edits.groupBy("row_id").agg(latest.alias("edit")).select(*columns)


def filter_newer_edits(edits: DataFrame, applied: DataFrame) -> DataFrame:
    """Return each row's latest edit if it is newer than any in `applied` (`row_id`, `edited_at`, `edit_id`)."""
    applied_versions = applied.filter("edit_id IS NOT NULL").selectExpr(
        "row_id", "struct(edited_at, edit_id) AS applied"
    )
    candidates = get_latest_edits(edits).join(applied_versions, "row_id", "left")
    return candidates.filter(
        "applied IS NULL OR applied < struct(edited_at, edit_id)"
    ).drop("applied")


def apply_edits(ledger: DataFrame, latest_edits: DataFrame) -> DataFrame:
    """Apply the upserts and deletes from `get_latest_edits` and return the ledger's sheet columns."""
    unchanged = ledger.join(latest_edits, "row_id", "left_anti").select(*LEDGER_COLUMNS)
    return unchanged.unionByName(
        latest_edits.filter(~is_delete()).select(*LEDGER_COLUMNS)
    )


def get_changed_visits(ledger: DataFrame, latest_edits: DataFrame) -> DataFrame:
    """Return the payable visits that `latest_edits` remove from a statement (`change` -1) or add to one (+1)."""
    before = (
        payable_visits(ledger)
        .join(latest_edits, "row_id", "left_semi")
        .withColumn("change", F.lit(-1))
    )
    after = payable_visits(latest_edits.filter(~is_delete())).withColumn(
        "change", F.lit(1)
    )
    net_changes = (
        before.unionByName(after)
        .groupBy(*DETAIL_COLUMNS)
        .agg(F.sum("change").alias("change"))
    )
    return net_changes.filter("change != 0 AND payee IS NOT NULL")


def sent_adjustments(ledger: DataFrame, edits: DataFrame) -> DataFrame:
    """Compute top-ups and clawbacks for visits edited after being sent. A reassigned visit produces one of each."""
    owed = get_latest_edits(
        edits.select("row_id", "edited_at", "edit_id", "edit_kind", "payee", "fee")
    ).select(
        "row_id",
        F.when(~is_delete(), F.col("payee")).alias("owed_to"),
        F.col("fee").alias("owed"),
    )
    paid = ledger.filter(is_sent()).selectExpr(
        "row_id", "payee AS paid_to", "fee AS paid"
    )
    affected_payees = paid.join(owed, "row_id").selectExpr(
        "*", "explode(array_distinct(array(paid_to, owed_to))) AS payee"
    )
    balances = affected_payees.filter("payee IS NOT NULL").selectExpr(
        "row_id",
        "payee",
        *(
            f"CAST(coalesce(IF(payee = {side}_to, {side}, 0), 0) AS {FEE}) AS {side}"
            for side in ("paid", "owed")
        ),
    )
    return balances.filter("paid != owed").selectExpr(
        "*", f"CAST(owed - paid AS {AMOUNT}) AS adjustment"
    )


def build_initial_history(ledger: DataFrame) -> DataFrame:
    """Build the version history of a ledger that has no edits yet."""
    null_timestamp = "CAST(NULL AS timestamp_ntz)"
    return ledger.selectExpr(
        "row_id",
        "1L AS version_no",
        *TRACKED_COLUMNS,
        "false AS deleted",
        f"{null_timestamp} AS valid_from",
        f"{null_timestamp} AS valid_to",
    )


def build_version_history(ledger: DataFrame, edits: DataFrame) -> DataFrame:
    """Build each row's SCD Type 2 history from deduplicated `edits`. No-op edits do not create a version."""
    edited = edits.select(
        "row_id",
        "edit_id",
        F.col("edited_at").alias("valid_from"),
        *(F.when(~is_delete(), F.col(name)).alias(name) for name in TRACKED_COLUMNS),
        is_delete().alias("deleted"),
    )
    original = ledger.selectExpr("row_id", *TRACKED_COLUMNS, "false AS deleted")
    states = edited.unionByName(original, allowMissingColumns=True)

    splitter = build_skew_splitter(edited, ["row_id"], ["valid_from", "edit_id"])
    state = F.struct(*TRACKED_COLUMNS, "deleted")
    versions = splitter.previous(states, "before", state).filter(
        ~F.col("before").eqNullSafe(state)
    )
    versions = splitter.following(
        splitter.number(versions, "version_no"), "valid_to", F.col("valid_from")
    )
    return versions.select(build_initial_history(ledger).columns)
