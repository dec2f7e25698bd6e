"""Pre-run ledger checks for visits that would go unpaid, be paid twice, or be paid at the wrong price."""

from decimal import Decimal
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feewright.conventions import LIST_SEPARATOR, NO, YES
from feewright.functions.dates import month_index
from feewright.functions.flags import (
    all_not_null,
    is_billed,
    is_complete,
    is_confirmed,
    is_payable,
    is_sent,
    is_unsent,
)
from feewright.functions.money import sum_amount, multiply_fee
from feewright.functions.text import is_ascii, normalize_whitespace, strip_accents
from feewright.operators.ordering import ordered_concat_aggs, build_skew_splitter
from feewright.schema import AMOUNT, BILLING_COLUMNS, SHEET_COLUMNS, VISIT_KEY_COLUMNS
from feewright.storage.workspace import prepare_skew_join_lookup, pin


def unpaid_payable_visits(ledger: DataFrame) -> DataFrame:
    """Return payable visits excluded from all totals by null billing columns, with the names of those columns."""
    missing = F.concat_ws(
        LIST_SEPARATOR, *(F.when(F.isnull(name), name) for name in BILLING_COLUMNS)
    )
    billed_payees = prepare_skew_join_lookup(
        ledger.filter(is_billed()).selectExpr("payee", "true AS is_paid").distinct()
    )
    unpaid = ledger.filter(is_payable() & ~is_complete()).join(
        billed_payees, "payee", "left"
    )
    has_lines = F.isnotnull("is_paid").alias("payee_has_lines")
    return unpaid.select("row_id", "payee", "fee", missing.alias("missing"), has_lines)


def flag_near_misses(ledger: DataFrame) -> DataFrame:
    """Return visits that would become payable if their flags were normalized for case, accents and whitespace."""

    def matches_flag(text: Column, expected: str) -> Column:
        return F.upper(normalize_whitespace(text)) == expected

    def may_match_flag(text: Column, expected: str) -> Column:
        return (text == expected) | (
            ~text.isin(YES, NO) & (~is_ascii(text) | matches_flag(text, expected))
        )

    sent = F.col("sent")
    confirmed = F.col("confirmed")
    # Prefilter with built-in functions so that few rows reach the Python UDF that strips accents.
    candidates = ledger.filter(
        ~is_payable() & may_match_flag(sent, NO) & may_match_flag(confirmed, YES)
    )
    near_misses = candidates.filter(
        matches_flag(strip_accents(sent), NO)
        & matches_flag(strip_accents(confirmed), YES)
    )
    misspelt = (
        F.when(is_confirmed(), "sent").when(is_unsent(), "confirmed").otherwise("both")
    )
    return near_misses.select(
        "row_id", "payee", "fee", "sent", "confirmed", misspelt.alias("misspelt")
    )


def duplicate_visits(ledger: DataFrame) -> DataFrame:
    """Return groups of duplicate billed visits, with their row IDs and the excess amount billed."""
    keys = [*BILLING_COLUMNS, "participant_id", "visit_label"]
    billed = ledger.filter(is_billed()).select(
        *keys, "row_id", F.xxhash64(*keys).alias("fingerprint")
    )
    # Counting by hash cheaply filters out most rows; the remaining candidates are grouped by the full key.
    duplicate_hashes = prepare_skew_join_lookup(
        billed.groupBy("fingerprint").count().filter("count > 1")
    )
    candidates = billed.join(duplicate_hashes, "fingerprint", "left_semi")
    entries = pin(
        candidates.selectExpr("*", "string(row_id) AS row_ids", "1 AS copies")
    )
    groups = (
        build_skew_splitter(entries, keys, ["row_id"])
        .condense(entries, lists=["row_ids"], sums=["copies"])
        .groupBy(keys)
        .agg(
            F.min("row_id").alias("first_row_id"),
            F.sum("copies").alias("copies"),
            ordered_concat_aggs("row_id", ["row_ids"])["row_ids"].alias("row_ids"),
        )
        .filter("copies > 1")
    )
    excess = multiply_fee("fee", F.col("copies") - 1).alias("excess")
    return groups.select(
        "first_row_id", "payee", "performed_on", "fee", "copies", "row_ids", excess
    )


def rebilled_visits(ledger: DataFrame, max_days: int = 7) -> DataFrame:
    """Return payable visits that match an already sent visit within `max_days`, with the nearest match.

    Uses a bucketed range join. Sent visits are aggregated to one row per key and day, and dates are grouped
    into buckets as wide as the search window. Each payable visit joins to the days of at most two buckets,
    regardless of how many duplicates were entered.
    """
    match_keys = list(VISIT_KEY_COLUMNS[:-1])
    visits = ledger.filter(all_not_null(*VISIT_KEY_COLUMNS)).withColumn(
        "day", F.unix_date("performed_on")
    )

    def bucket_key(day: str) -> Column:
        return F.xxhash64(*match_keys, F.expr(f"floor(({day}) / {2 * max_days + 1})"))

    candidate_buckets = F.array_distinct(
        F.array(bucket_key(f"day - {max_days}"), bucket_key(f"day + {max_days}"))
    )
    payable = visits.filter(is_payable()).withColumn(
        "stretch", F.explode(candidate_buckets)
    )
    sent_days = prepare_skew_join_lookup(
        visits.filter(is_sent())
        .withColumn("stretch", bucket_key("day"))
        .join(
            prepare_skew_join_lookup(payable.select("stretch").distinct()),
            "stretch",
            "left_semi",
        )
        .groupBy(*match_keys, F.col("day").alias("sent_day"))
        .agg(
            F.count("*").alias("twins"),
            F.min(F.struct("row_id", "payee")).alias("first_twin"),
        )
    )
    matches = (
        payable.join(
            sent_days.withColumn("stretch", bucket_key("sent_day")),
            ["stretch", *match_keys],
        )
        .filter(f"abs(day - sent_day) <= {max_days}")
        .groupBy("row_id", "payee", "fee", "day")
        .agg(
            F.expr("sum(twins) AS matches"),
            F.expr("min(struct(abs(day - sent_day), first_twin, sent_day)) AS nearest"),
        )
    )
    return matches.selectExpr(
        "row_id",
        "nearest.first_twin.row_id AS sent_row_id",
        "matches",
        "day - nearest.sent_day AS days_apart",
        "coalesce(payee = nearest.first_twin.payee, false) AS same_payee",
        "fee",
    )


def fee_deviations(ledger: DataFrame, min_rows: int = 3) -> DataFrame:
    """Return payable visits whose fee differs from the majority fee for their site, study, service and month."""
    group_keys = ["site", "study", "service_type", "month"]
    priced = ledger.filter(all_not_null(*BILLING_COLUMNS[1:])).withColumn(
        "month", month_index()
    )
    majority_fees = prepare_skew_join_lookup(
        priced.groupBy(*group_keys, "fee")
        .agg(F.count("*").alias("votes"))
        .groupBy(group_keys)
        .agg(
            F.sum("votes").alias("group_rows"),
            F.max("votes").alias("votes"),
            F.max_by("fee", "votes").alias("usual_fee"),
        )
        .filter(
            f"group_rows >= {min_rows} AND 2 * votes > group_rows AND votes < group_rows"
        )
    )
    deviations = (
        priced.filter(is_payable())
        .join(majority_fees, group_keys)
        .filter("fee != usual_fee")
    )
    difference = f"CAST(fee - usual_fee AS {AMOUNT}) AS difference"
    return deviations.selectExpr(
        "row_id", "payee", "fee", "usual_fee", "group_rows", difference
    )


def crowded_days(
    ledger: DataFrame, max_sites: int = 2, max_participants: int = 12
) -> DataFrame:
    """Return the days on which a payee has an implausibly high number of distinct sites or participants."""
    group_keys = ["payee", "performed_on"]
    visits = ledger.filter(all_not_null(*group_keys)).withColumn(
        "fingerprint", F.xxhash64(*group_keys)
    )
    # Exact distinct counts are expensive, so compute them only for days that could exceed a threshold.
    candidates = prepare_skew_join_lookup(
        visits.groupBy("fingerprint")
        .agg(
            F.count("*").alias("entries"),
            F.expr("min(xxhash64(site)) < max(xxhash64(site)) AS moved"),
        )
        .filter(f"entries > {max_participants} OR IF(moved, entries, 1) > {max_sites}")
    )
    payee_days = visits.join(candidates, "fingerprint", "left_semi").groupBy(group_keys)
    return payee_days.agg(
        F.count_distinct("site").alias("sites"),
        F.count_distinct("study", "participant_id").alias("participants"),
        F.count("*").alias("row_count"),
        sum_amount(where=is_payable()).alias("payable_fees"),
    ).filter(f"sites > {max_sites} OR participants > {max_participants}")


def monetary_unit_sample(
    ledger: DataFrame,
    interval: Decimal = Decimal("5000.00"),
    start: Decimal = Decimal("2500.00"),
) -> DataFrame:
    """Sample the billed visits at which the running fee total reaches `start` and every `interval` after it."""
    if not 0 < start <= interval:
        raise ValueError("the first sampling point must lie within the first interval")
    billed = ledger.filter(is_billed() & (F.col("fee") > 0)).select(
        "row_id", "payee", "fee"
    )
    cumulative = build_skew_splitter(billed, [], ["row_id"]).running_totals(
        billed, running_total=F.col("fee")
    )

    def count_sampling_points(total: str) -> str:
        return f"({total} + {interval - start:f}) DIV {interval:f}"

    hits = f"{count_sampling_points('running_total')} - {count_sampling_points('running_total - fee')} AS hits"
    return cumulative.selectExpr(
        "row_id", "payee", "fee", "running_total", hits
    ).filter("hits > 0")


def profile_columns(ledger: DataFrame) -> DataFrame:
    """Profile each sheet column: null, distinct and padded counts, maximum length and most frequent value."""

    def value_counts(name: str) -> DataFrame:
        # Each scan reads a single column and groups on its native type.
        return (
            ledger.groupBy(name)
            .count()
            .selectExpr(f"'{name}' AS column_name", f"string({name}) AS value", "count")
        )

    # Every column gets a row, even if the ledger is empty.
    names = F.explode(F.lit(list(SHEET_COLUMNS)))
    placeholder_rows = ledger.sparkSession.range(1, numPartitions=1).select(
        names, F.lit(None), F.lit(0)
    )
    counts = reduce(
        DataFrame.union, [*map(value_counts, SHEET_COLUMNS), placeholder_rows]
    )
    column_stats = counts.groupBy("column_name").agg(
        F.expr("sum(IF(value IS NULL, count, 0)) AS null_rows"),
        F.expr("count(value) AS distinct_values"),
        F.expr("sum(IF(value != trim(value), count, 0)) AS padded_rows"),
        F.expr("bigint(max(length(value))) AS max_length"),
        F.expr(
            "min(struct(-count, value, count)) FILTER (WHERE value IS NOT NULL) AS top"
        ),
    )
    return column_stats.selectExpr(
        "* EXCEPT (top)", "top.value AS top_value", "coalesce(top.count, 0) AS top_rows"
    )
