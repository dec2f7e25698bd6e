"""Date expressions, including parsers for date strings and Excel serial dates. All are time zone independent."""

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from feewright.functions.money import parse_cell_number

_YEAR = r"((?:19|[2-9]\d)\d\d)"
_MONTH = r"(0?[1-9]|1[0-2])"
_DAY = r"(0?[1-9]|[12]\d|3[01])"
_ISO_DATE_PATTERN = rf"\A{_YEAR}-\d\d-\d\d(?:[ T](?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d)?\z"
_MONTH_FIRST_PATTERN = rf"\A{_MONTH}/{_DAY}/{_YEAR}\z"
_DAY_FIRST_PATTERN = rf"\A{_DAY}/{_MONTH}/{_YEAR}\z"

_EXCEL_EPOCH_1900 = dt.date(1899, 12, 31)
_EXCEL_EPOCH_1904 = dt.date(1904, 1, 1)
# Excel's 1900 date system assigns this serial number to the nonexistent date 29 February 1900.
_INVALID_LEAP_DAY_SERIAL = 60


def format_month(date_col: Column | str = "performed_on") -> Column:
    """Format a date as `yyyy-MM`, which sorts chronologically."""
    return _format_year_month(F.year(date_col), F.month(date_col))


def month_index(date_col: Column | str = "performed_on") -> Column:
    """Return the number of months since January of year 0, for grouping and month arithmetic."""
    return F.year(date_col) * 12 + F.month(date_col) - 1


def format_month_index(index: Column) -> Column:
    """Format a `month_index` as `yyyy-MM`."""
    return _format_year_month(F.floor(index / 12), index % 12 + 1)


def date_to_month_index(date: dt.date) -> int:
    """Return the `month_index` of a Python date."""
    return date.year * 12 + date.month - 1


def entry_date() -> Column:
    return F.expr("CAST(entered_at AS date)")


def entry_lag_days() -> Column:
    """Return the number of days from a visit to its ledger entry date."""
    return F.datediff(entry_date(), "performed_on")


def parse_iso_date(text: Column) -> Column:
    """Parse `yyyy-MM-dd`, with an optional time of day, as a date. Return null if invalid."""
    return F.when(
        text.rlike(_ISO_DATE_PATTERN), F.substring(text, 1, 10).try_cast("date")
    )


def parse_slash_date(text: Column, day_first: bool) -> Column:
    """Parse `M/d/yyyy`, or `d/M/yyyy` if `day_first`. Return null if the text is not a date in that format."""
    pattern, iso_replacement = (
        (_DAY_FIRST_PATTERN, "$3-$2-$1")
        if day_first
        else (_MONTH_FIRST_PATTERN, "$3-$1-$2")
    )
    return F.when(
        text.rlike(pattern),
        F.regexp_replace(text, pattern, iso_replacement).try_cast("date"),
    )


def parse_serial_date(text: Column, is_1904: Column) -> Column:
    """Convert an Excel serial number to a date. Return null if it is invalid or out of range."""
    serial = F.floor(parse_cell_number(text, "decimal(38,30)")).cast("int")
    is_valid_1904 = serial.between(0, (dt.date.max - _EXCEL_EPOCH_1904).days)
    is_valid_1900 = serial.between(1, (dt.date.max - _EXCEL_EPOCH_1900).days + 1) & (
        serial != _INVALID_LEAP_DAY_SERIAL
    )
    days_since_epoch = serial - (serial > _INVALID_LEAP_DAY_SERIAL).cast("int")
    return F.when(
        is_1904, F.when(is_valid_1904, F.date_add(F.lit(_EXCEL_EPOCH_1904), serial))
    ).when(is_valid_1900, F.date_add(F.lit(_EXCEL_EPOCH_1900), days_since_epoch))


def _format_year_month(year: Column, month: Column) -> Column:
    # Several times faster than a date formatter, which would be the most expensive step of a scan.
    year_text = year.cast("string")
    padded_year = F.when(year.between(0, 999), F.lpad(year_text, 4, "0")).otherwise(
        year_text
    )
    return F.concat(padded_year, F.lit("-"), F.lpad(month.cast("string"), 2, "0"))
