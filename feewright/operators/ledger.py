"""Parse, filter and summarize ledger rows for a payment run."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feewright.functions.dates import parse_iso_date, format_month, parse_slash_date
from feewright.functions.flags import (
    is_complete,
    is_confirmed,
    is_payable,
    is_sent,
    is_unsent,
)
from feewright.functions.money import sum_amount, parse_fee
from feewright.schema import DETAIL_COLUMNS

OUTCOMES = (
    "already_sent",
    "sent_unclear",
    "unconfirmed",
    "no_payee",
    "incomplete",
    "billed",
)


def payable_visits(
    ledger: DataFrame, require_confirmed: bool = True, keep: Sequence[str] = ()
) -> DataFrame:
    """Return visits not yet sent for payment, with the statement detail columns and the `keep` columns.

    With `require_confirmed=False`, unconfirmed visits are included.
    """
    due = ledger.filter(is_payable() if require_confirmed else is_unsent())
    return due.withColumn("service_month", format_month()).select(
        *DETAIL_COLUMNS, *keep
    )


def parse_dates(
    rows: DataFrame,
    day_first: bool = False,
    strict: bool = False,
    formats: Sequence[str] = (),
) -> DataFrame:
    """Parse `date_text` into `performed_on` and record the matched format in `reading`.

    `reading` is blank, iso, month_first, day_first or unreadable, or custom if one of the additional `formats`
    (Spark date patterns) matched. Ambiguous slash dates are parsed month first unless `day_first` is set. With
    `strict`, an unparseable date fails the job with an error that identifies the row.
    """
    text = F.trim("date_text")
    parse_attempts = {"_iso": parse_iso_date(text)}
    for format_name in (
        ("_day_first", "_month_first") if day_first else ("_month_first", "_day_first")
    ):
        parse_attempts[format_name] = parse_slash_date(
            text, day_first=format_name == "_day_first"
        )
    if formats:
        parse_attempts["_custom"] = F.coalesce(
            *(F.try_to_date(text, pattern) for pattern in formats)
        )

    is_blank = F.coalesce(text, F.lit("")) == ""
    matched_format = F.when(is_blank, "blank")
    for attempt in parse_attempts:
        matched_format = matched_format.when(
            F.isnotnull(attempt), attempt.removeprefix("_")
        )
    parsed_date = F.coalesce(*parse_attempts)
    on_failure = F.lit("unreadable")
    if strict:
        on_failure = F.raise_error(
            F.format_string(
                "row %s has the unreadable date '%s'", "row_id", "date_text"
            )
        )
        parsed_date = F.coalesce(parsed_date, F.when(~is_blank, on_failure))
    output_columns = {
        "reading": matched_format.otherwise(on_failure),
        "performed_on": parsed_date,
    }
    return (
        rows.withColumns(parse_attempts)
        .withColumns(output_columns)
        .drop(*parse_attempts)
    )


def parse_raw_visits(
    raw: DataFrame, day_first: bool = False, formats: Sequence[str] = ()
) -> DataFrame:
    """Parse `performed_on` and `fee`, adding an error `reason` where a non-blank date or fee cannot be parsed."""
    parsed = parse_dates(raw, day_first, formats=formats).withColumn(
        "fee", parse_fee(F.col("fee_text"))
    )
    return parsed.withColumn("reason", parse_error_reason()).drop("reading")


def parse_error_reason() -> Column:
    """Return bad_date, bad_fee or bad_date_and_fee for non-blank values that failed to parse, otherwise null."""
    bad_date = F.expr("performed_on IS NULL AND trim(date_text) != ''")
    bad_fee = F.expr("fee IS NULL AND trim(fee_text) != ''")
    return (
        F.when(bad_date & bad_fee, "bad_date_and_fee")
        .when(bad_date, "bad_date")
        .when(bad_fee, "bad_fee")
    )


def unsent_totals(ledger: DataFrame) -> DataFrame:
    """Aggregate unsent visits per payee, split into amounts due and amounts awaiting confirmation."""
    return (
        ledger.filter(is_unsent() & F.isnotnull("payee"))
        .groupBy("payee")
        .agg(
            F.count("*").alias("unsent_rows"),
            F.count_if(~is_confirmed()).alias("unconfirmed_rows"),
            sum_amount(where=is_complete()).alias("amount_unsent"),
            sum_amount(where=is_complete() & is_confirmed()).alias("amount_due"),
            sum_amount(where=is_complete() & ~is_confirmed()).alias("amount_held"),
        )
    )


def control_totals(ledger: DataFrame) -> DataFrame:
    """Return row counts, payee counts and fee totals for each of the `OUTCOMES`, which cover the whole ledger."""
    outcome = (
        F.when(is_sent(), "already_sent")
        .when(~is_unsent(), "sent_unclear")
        .when(~is_confirmed(), "unconfirmed")
        .when(F.isnull("payee"), "no_payee")
        .when(~is_complete(), "incomplete")
        .otherwise("billed")
    )
    per_payee = ledger.groupBy(outcome.alias("outcome"), "payee").agg(
        F.count("*").alias("row_count"), F.sum("fee").alias("fee")
    )
    placeholder_rows = ledger.sparkSession.range(1, numPartitions=1).select(
        F.explode(F.lit(list(OUTCOMES))).alias("outcome"), F.lit(0).alias("row_count")
    )
    return (
        per_payee.unionByName(placeholder_rows, allowMissingColumns=True)
        .groupBy("outcome")
        .agg(
            F.sum("row_count").alias("row_count"),
            F.count("payee").alias("payees"),
            sum_amount().alias("amount"),
        )
    )
