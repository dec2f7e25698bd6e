"""Repair manually entered dates and fees that are ambiguous or fail strict parsing."""

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feewright.functions.dates import (
    parse_iso_date,
    format_month,
    parse_serial_date,
    parse_slash_date,
)
from feewright.functions.flags import is_complete, is_payable
from feewright.functions.money import parse_fee
from feewright.functions.text import normalize_whitespace
from feewright.operators.ledger import parse_dates, parse_raw_visits
from feewright.storage.workspace import prepare_skew_join_lookup, pin

# Month names in Portuguese and English; each may be abbreviated to its first three letters.
MONTH_NAMES = (
    ("janeiro", "january"),
    ("fevereiro", "february"),
    ("março", "marco", "march"),
    ("abril", "april"),
    ("maio", "may"),
    ("junho", "june"),
    ("julho", "july"),
    ("agosto", "august"),
    ("setembro", "september", "sept"),
    ("outubro", "october"),
    ("novembro", "november"),
    ("dezembro", "december"),
)

_TIME_OF_DAY_PATTERN = r"(?:(?<=\d)t|\s)(?:[àa]s\s+|at\s+)?\d{1,2}[:h](?:\d\d(?::\d\d(?:\.\d+)?)?)?\s*(?:[ap]m|z)?\s*\z"
_WEEKDAY_PATTERN = r"\A\s*(?:(?:segunda|ter[çc]a|quarta|quinta|sexta)(?:[- ]feira)?|s[áa]bado|domingo|[a-z]+day)"
_FILLER_PATTERN = r"(?<=\d)(?:st|nd|rd|th)\b|[º°]|\b(?:de|of|dia)\b|[-./,]"
# Format name -> (regex, replacement in ISO order). Applied to normalized text, where month names are tokens like `m7`.
_YEAR_PATTERN = r"(\d{4}|\d\d)"
_DATE_FORMATS = {
    "day_month_name": (rf"(\d\d?) m(\d\d?) {_YEAR_PATTERN}", "$3-$2-$1"),
    "month_name_day": (rf"m(\d\d?) (\d\d?) {_YEAR_PATTERN}", "$3-$1-$2"),
    "year_first": (r"(\d{4})(?: m?(?=\d\d? )|(?=\d{4}\z))(\d\d?) ?(\d\d?)", "$1-$2-$3"),
    "day_first": (
        rf"(\d\d?(?= )|\d\d) ?(\d\d?(?= )|\d\d(?=\d{{4}})) ?{_YEAR_PATTERN}",
        "$3-$2-$1",
    ),
    "month_first": (
        rf"(\d\d?(?= )|\d\d) ?(\d\d?(?= )|\d\d(?=\d{{4}})) ?{_YEAR_PATTERN}",
        "$3-$1-$2",
    ),
}
_MONTH_FORMATS = ((r"(\d{4}) m?(\d\d?)", "$1-$2-1"), (r"m?(\d\d?) (\d{4})", "$2-$1-1"))

# A day/month order is dominant when it is at least this many times as frequent as the opposite order.
_DOMINANT_FORMAT_RATIO = 10

# Format name -> (amount regex, thousands separator regex). Values such as 1,500 or 150 200 match neither
# format because they are ambiguous: the first could mean 1.5, and the second two separate amounts.
_FEE_FORMATS = {
    "decimal_comma": (
        r"\d+,\d\d?|\d{1,3}([.\h]\d{3})+,\d\d?|\d{1,3}(\.\d{3}){2,}|\d{1,3}(\h\d{3}){2,}",
        r"[.\h]",
    ),
    "decimal_point": (
        r"\d+(\.\d\d?)?|\d{1,3}([,\h]\d{3})+\.\d\d?|\d{1,3}(,\d{3}){2,}",
        r"[,\h]",
    ),
}
_CURRENCY_PATTERN = r"(?:R\$|BRL|reais)"
# Matches the full string, capturing the sign and the amount without its optional currency prefix or suffix.
_CURRENCY_AMOUNT_PATTERN = rf"(?i)\A\h*+(-?)(?:{_CURRENCY_PATTERN}\h*+(.*?)|(.*?)\h*+{_CURRENCY_PATTERN}?)\h*+\z"

# Pivot year: two-digit years map into the 100-year range starting here.
_TWO_DIGIT_YEAR_START = 1973


def repair_values(
    rows: DataFrame, fee_column: str, day_first: bool = False
) -> DataFrame:
    """Fill null `performed_on` and `fee` values using `repair_date` and `repair_fee`, where the text can be parsed.

    Non-null values are never overwritten. Adds a `repaired` column with the value date, fee, both or none.
    """
    repairs = {
        "_date": F.when(
            F.isnull("performed_on"), repair_date(F.col("date_text"), day_first)
        ),
        "_fee": F.when(F.isnull("fee"), repair_fee(F.col(fee_column))),
    }
    output_columns = {
        "performed_on": F.coalesce("performed_on", "_date"),
        "fee": F.coalesce("fee", "_fee"),
        "repaired": F.expr(
            "IF(_date IS NULL, IF(_fee IS NULL, 'none', 'fee'), IF(_fee IS NULL, 'date', 'both'))"
        ),
    }
    return rows.withColumns(repairs).withColumns(output_columns).drop(*repairs)


def repair_date(text: Column, day_first: bool = False) -> Column:
    """Parse the non-standard date formats accepted for payment without manual review, or return null.

    Accepts slash-style dates with dots or a two-digit year, preferring the run's day/month order; `2022-03`, parsed
    as the first of the month; and `3 de março de 2022`. See `recover_dates` for suggestions in many more formats.
    """
    text = F.lower(F.trim(text))

    def extract_groups(pattern: str, *groups: int) -> list[Column]:
        return [F.regexp_extract(text, rf"\A{pattern}\z", group) for group in groups]

    first, second, year = extract_groups(r"(\d\d?)([./])(\d\d?)\2(\d\d|\d{4})", 1, 3, 4)
    full_year = (
        F.pmod(year.try_cast("int") - _TWO_DIGIT_YEAR_START, 100)
        + _TWO_DIGIT_YEAR_START
    )
    slash_date = F.concat_ws(
        "/",
        first,
        second,
        F.when(F.length(year) == 2, full_year.cast("string")).otherwise(year),
    )
    day, month_name, year = extract_groups(r"(\d\d?) de (\p{L}+) de (\d{4})", 1, 2, 3)
    month = F.array_position(
        F.lit([names[0] for names in MONTH_NAMES]), month_name
    ).cast("string")
    return F.coalesce(
        parse_slash_date(slash_date, day_first),
        parse_slash_date(slash_date, not day_first),
        parse_iso_date(F.concat(text, F.lit("-01"))),
        parse_slash_date(F.concat_ws("/", day, month, year), day_first=True),
    )


def repair_fee(text: Column) -> Column:
    """Parse a formatted amount such as `R$ 1.084,05`, returning null if it is invalid or ambiguous."""
    return F.coalesce(*_parse_fee_candidates(text).values())


def compute_ambiguous_date_impact(raw: DataFrame) -> DataFrame:
    """Return the payee-months whose payable visit count changes if slash dates are parsed day-first."""
    parsed = parse_dates(raw.filter(is_payable() & F.isnotnull("payee")))
    day_first_date = F.coalesce(
        parse_slash_date(F.trim("date_text"), day_first=True), "performed_on"
    )
    candidates = parsed.select(
        "payee", F.posexplode(F.array(format_month(), format_month(day_first_date)))
    )
    return (
        candidates.toDF("payee", "reading", "service_month")
        .filter("service_month IS NOT NULL")
        .groupBy("payee", "service_month")
        .agg(
            F.expr("count_if(reading = 0) AS rows_month_first"),
            F.expr("count_if(reading = 1) AS rows_day_first"),
        )
        .filter("rows_month_first != rows_day_first")
    )


def recover_dates(
    raw: DataFrame, run_date: dt.date, lookback_years: int = 20
) -> DataFrame:
    """Suggest a date for each row whose `date_text` fails strict parsing.

    `method` is the matched format, or `unrecovered`. An ambiguous day/month order is inferred from other dates
    with the same text pattern. If that is inconclusive, it defaults to day-first (the Brazilian convention) and
    `other_reading` holds the alternative, as it does for `22-03-15`, which may be year-first. A month without
    a day yields only `service_month`, which is sufficient for a statement. Dates after `run_date` or more than
    `lookback_years` years before it are never suggested. `can_be_paid` is true when the month is unambiguous and
    the visit is billable once its fee is also repaired.
    """
    unparsed = (
        parse_dates(raw)
        .filter("reading = 'unreadable'")
        .withColumn("words", _normalize_date_text(F.col("date_text")))
    )
    normalized_text = F.col("words")

    def null_if_out_of_range(date: Column) -> Column:
        return F.when(
            date.between(F.add_months(F.lit(run_date), -12 * lookback_years), run_date),
            date,
        )

    def parse_format(pattern: str, replacement: str) -> Column:
        iso_text = F.regexp_replace(
            F.regexp_replace(normalized_text, rf"\A{pattern}\z", replacement),
            r"\A(?=\d\d-)",
            "20",
        )
        return null_if_out_of_range(
            F.when(normalized_text.rlike(rf"\A{pattern}\z"), iso_text.try_cast("date"))
        )

    dates_by_format = {
        name: parse_format(*spec) for name, spec in _DATE_FORMATS.items()
    }
    is_iso_like = F.col("date_text").rlike(r"\A\s*\d\d-\d\d-\d\d(?!\d)")
    dates_by_format["short_year_first"] = F.when(
        is_iso_like, parse_format(r"(\d\d) (\d\d) (\d\d)", "$1-$2-$3")
    )
    serial_number = F.regexp_extract("date_text", r"\A\s*(\d{5})(?:\.\d+)?\s*\z", 1)
    dates_by_format["day_number"] = null_if_out_of_range(
        parse_serial_date(serial_number, is_1904=F.lit(False))
    )
    candidates = unparsed.withColumns(
        dates_by_format
        | {"month_only": F.coalesce(*(parse_format(*spec) for spec in _MONTH_FORMATS))}
    )
    candidates = _resolve_ambiguous_dates(candidates)

    recovered_date = F.coalesce(*dates_by_format)
    alternative_date = F.coalesce(
        *(
            F.nullif(F.col(name), recovered_date)
            for name in ("month_first", "short_year_first")
        )
    )
    fee = F.coalesce(parse_fee(F.col("fee_text")), repair_fee(F.col("fee_text")))
    parsed_columns = {
        "performed_on": F.coalesce(recovered_date, "month_only"),
        "fee": fee,
    }
    return candidates.withColumns(parsed_columns).select(
        "row_id",
        "payee",
        "date_text",
        _first_non_null_name([*dates_by_format, "month_only"]),
        recovered_date.alias("performed_on"),
        format_month().alias("service_month"),
        alternative_date.alias("other_reading"),
        "fee",
        (is_payable() & is_complete() & alternative_date.isNull()).alias("can_be_paid"),
    )


def recover_fees(raw: DataFrame) -> DataFrame:
    """Suggest a `fee` for each row whose `fee_text` fails strict parsing, such as `R$ 1.084,05`.

    `method` is the matched format, or `unrecovered`. `can_be_paid` is true when the visit
    is billable once its date is also repaired.
    """
    unparsed = parse_raw_visits(raw).filter("reason IN ('bad_fee', 'bad_date_and_fee')")
    parsed_columns = {
        "fee": F.coalesce(*_FEE_FORMATS),
        "performed_on": F.nvl("performed_on", repair_date(F.col("date_text"))),
    }
    candidates = unparsed.withColumns(
        _parse_fee_candidates(F.col("fee_text"))
    ).withColumns(parsed_columns)
    return candidates.select(
        "row_id",
        "payee",
        "fee_text",
        _first_non_null_name(_FEE_FORMATS),
        "fee",
        (is_payable() & is_complete()).alias("can_be_paid"),
    )


def _parse_fee_candidates(text: Column) -> dict[str, Column]:
    amount_text = F.regexp_replace(text, _CURRENCY_AMOUNT_PATTERN, "$1$2$3")

    def parse_format(pattern: str, thousands_separators: str) -> Column:
        normalized_text = F.translate(
            F.regexp_replace(amount_text, thousands_separators, ""), ",", "."
        )
        return F.when(
            amount_text.rlike(rf"\A-?({pattern})\z"), parse_fee(normalized_text)
        )

    return {name: parse_format(*spec) for name, spec in _FEE_FORMATS.items()}


def _resolve_ambiguous_dates(candidates: DataFrame) -> DataFrame:
    """Resolve day/month ambiguity using the dominant order, if any, among unambiguous dates with the same pattern."""
    text_pattern = F.regexp_replace(
        F.regexp_replace(F.trim("date_text"), r"\d{4}", "Y"), r"\d+", "N"
    )
    candidates = pin(candidates.withColumn("style", text_pattern))
    opposites = {"day_first": "month_first", "month_first": "day_first"}
    unambiguous_counts = (
        F.expr(
            f"count_if({order} IS NOT NULL AND {opposite} IS NULL) AS clearly_{order}"
        )
        for order, opposite in opposites.items()
    )
    pattern_stats = prepare_skew_join_lookup(
        candidates.groupBy("style").agg(*unambiguous_counts)
    )
    return candidates.join(pattern_stats, "style").withColumns(
        {
            order: F.expr(
                f"IF({opposite} IS NOT NULL AND clearly_{opposite} >= {_DOMINANT_FORMAT_RATIO} * (clearly_{order} + 1), NULL, {order})"
            )
            for order, opposite in opposites.items()
        }
    )


def _first_non_null_name(columns: Iterable[str]) -> Column:
    """Return the name of the first non-null column as `method`, or `unrecovered` if all are null."""
    return F.coalesce(
        *(F.when(F.isnotnull(name), name) for name in columns), F.lit("unrecovered")
    ).alias("method")


def _normalize_date_text(text: Column) -> Column:
    """Normalize date text to numbers and month tokens (such as `m7`) separated by single spaces."""
    text = F.regexp_replace(
        F.lower(text),
        f"{_TIME_OF_DAY_PATTERN}|{_WEEKDAY_PATTERN}|{_FILLER_PATTERN}",
        " ",
    )
    for month, names in enumerate(MONTH_NAMES, start=1):
        month_pattern = "|".join(dict.fromkeys([*names, *(name[:3] for name in names)]))
        text = F.regexp_replace(
            text, rf"(?<!\p{{L}})(?:{month_pattern})(?!\p{{L}})", f" m{month} "
        )
    return normalize_whitespace(text)
