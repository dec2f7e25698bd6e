"""Predicates on ledger rows. Flags are matched exactly, and predicates never evaluate to null."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from feewright.conventions import NO, YES
from feewright.schema import BILLING_COLUMNS


def is_sent() -> Column:
    return F.expr(f"sent <=> '{YES}'")


def is_unsent() -> Column:
    """Match rows explicitly marked as not sent. A blank or misspelt flag is neither sent nor unsent."""
    return F.expr(f"sent <=> '{NO}'")


def is_confirmed() -> Column:
    return F.expr(f"confirmed <=> '{YES}'")


def is_payable() -> Column:
    """Match rows that are confirmed and not yet sent for payment."""
    return is_unsent() & is_confirmed()


def all_not_null(*columns: str) -> Column:
    return F.expr(" AND ".join(f"{name} IS NOT NULL" for name in columns))


def is_complete() -> Column:
    """Match rows with no nulls in the columns required for a statement line."""
    return all_not_null(*BILLING_COLUMNS)


def is_billed() -> Column:
    """Match rows that are payable and complete, which the next run will pay."""
    return is_payable() & is_complete()
