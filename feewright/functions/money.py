"""Parsing and decimal arithmetic for monetary amounts, exact to the cent."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from feewright.schema import AMOUNT, FEE

_FEE_PATTERN = r"\A-?\d{1,15}(\.\d+)?\z"
_CELL_NUMBER_PATTERN = r"\A[-+]?(\d+\.?\d*|\.\d+)([eE][-+]?\d{1,3})?\z"


def sum_amount(value: Column | str = "fee", where: Column | None = None) -> Column:
    """Sum `value` over the rows matching `where`, returning 0.00 if there are none."""
    if where is not None:
        value = F.when(where, F.col(value) if isinstance(value, str) else value)
    return F.coalesce(F.sum(value), F.lit(0)).cast(AMOUNT)


def multiply_fee(fee: Column | str, count: Column | str) -> Column:
    """Multiply a fee by an integer count and cast the result to `AMOUNT`."""
    fee, count = (
        F.col(factor) if isinstance(factor, str) else factor for factor in (fee, count)
    )
    return (fee * count).cast(AMOUNT)


def parse_fee(text: Column) -> Column:
    """Parse a fee such as `150` or `99.995`, rounding to the cent (half away from zero). Return null if invalid."""
    text = F.trim(text)
    return F.when(text.rlike(_FEE_PATTERN), text.try_cast(FEE))


def parse_cell_number(text: Column, decimal_type: str) -> Column:
    """Parse a numeric cell's raw value as `decimal_type`. Return null on invalid input or overflow."""
    return F.when(text.rlike(_CELL_NUMBER_PATTERN), text.try_cast(decimal_type))
