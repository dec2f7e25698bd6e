"""Column names and types for the tables shared across jobs."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

FEE = "decimal(18,2)"
AMOUNT = "decimal(28,2)"

# The ten columns that coordinators fill in on a ledger sheet.
SHEET_COLUMNS = {
    "payee": "string",
    "site": "string",
    "study": "string",
    "service_type": "string",
    "performed_on": "date",
    "participant_id": "string",
    "visit_label": "string",
    "fee": FEE,
    "sent": "string",
    "confirmed": "string",
}
LEDGER_COLUMNS = {"row_id": "bigint", **SHEET_COLUMNS}

# A payable visit is billed only if all of these columns are non-null.
BILLING_COLUMNS = ("payee", "site", "study", "performed_on", "service_type", "fee")

# Grouping keys for statement lines, in sort order.
LINE_ORDER = ("site", "study", "service_month", "service_type", "fee")
LINE_KEYS = ("payee", *LINE_ORDER)

# Visit columns shown on a statement as evidence of the work performed.
DETAIL_COLUMNS = (
    "row_id",
    "payee",
    "site",
    "study",
    "service_type",
    "service_month",
    "participant_id",
    "visit_label",
    "fee",
)

# Natural key of a visit: rows that match on these columns are duplicates, regardless of payee.
VISIT_KEY_COLUMNS = (
    "study",
    "participant_id",
    "visit_label",
    "service_type",
    "performed_on",
)

TAX_IDENTITY_COLUMNS = ("person_tax_id", "company_name", "company_tax_id")


class SchemaError(ValueError):
    """Raised when a required input column is missing or has the wrong type."""


def require_columns(df: DataFrame, expected_types: Mapping[str, str]) -> None:
    """Check that `df` has the expected columns and types, or raise `SchemaError` listing every mismatch."""
    actual_types = dict(df.dtypes)
    errors = [
        f"{name} must be {dtype} but is {actual_types.get(name, 'missing')}"
        for name, dtype in expected_types.items()
        if actual_types.get(name) != dtype
    ]
    if errors:
        raise SchemaError("; ".join(errors))
