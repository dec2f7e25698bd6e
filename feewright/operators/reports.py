"""Finance reports over the ledger.

Reports aggregate before applying window functions, so window partitions are bounded by the months or days per key.
"""

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feewright.functions.dates import (
    entry_date,
    entry_lag_days,
    month_index,
    date_to_month_index,
    format_month_index,
)
from feewright.functions.flags import (
    all_not_null,
    is_billed,
    is_complete,
    is_confirmed,
    is_payable,
    is_sent,
    is_unsent,
)
from feewright.functions.money import sum_amount
from feewright.operators.ordering import (
    SkewSplitter,
    ordered_concat_aggs,
    build_skew_splitters,
    build_noop_splitter,
)
from feewright.schema import AMOUNT
from feewright.storage.workspace import pin, materialize_to_parquet

# Aging buckets as inclusive (min, max) bounds in days; None means unbounded.
AGE_BANDS = {
    "due_future": (None, -1),
    "due_0_30": (0, 30),
    "due_31_90": (31, 90),
    "due_91_365": (91, 365),
    "due_over_365": (366, None),
}


def get_earned_visits(ledger: DataFrame) -> DataFrame:
    """Return confirmed, complete visits, whether sent or not, with their `month_index` in a `month` column."""
    return ledger.filter(is_confirmed() & is_complete()).withColumn(
        "month", month_index()
    )


def study_cost_rollup(ledger: DataFrame) -> DataFrame:
    """Roll up fees by study, site and month, with subtotals, a grand total and exact distinct counts at every level.

    A single ROLLUP with two distinct counts would expand every row twelve times, so the ledger is
    pre-aggregated before it is rolled up.
    """
    visits = get_earned_visits(ledger)
    levels = ["study", "site", "month"]
    amount_filters = {
        "amount": None,
        "amount_sent": is_sent(),
        "amount_due": is_unsent(),
    }
    pre_aggregated = visits.groupBy(*levels, "sent").agg(
        F.count("*").alias("visits"), F.sum("fee").alias("fee")
    )
    aggregates = [
        pre_aggregated.rollup(*levels).agg(
            F.sum("visits").alias("visit_count"),
            *(
                sum_amount(where=condition).alias(name)
                for name, condition in amount_filters.items()
            ),
        ),
        # Ensure a grand total row exists even when the ledger is empty.
        ledger.sparkSession.range(1, numPartitions=1).toDF("visit_count"),
    ]
    aggregates += _count_distinct_by_level(visits, ["payee"], "payees")
    aggregates += _count_distinct_by_level(
        visits, ["study", "participant_id"], "participants"
    )

    unioned = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), aggregates
    )
    counts = [
        F.coalesce(F.sum(name), F.lit(0)).alias(name)
        for name in ("visit_count", "payees", "participants")
    ]
    depth = sum(F.isnotnull(name).cast("int") for name in levels).alias("depth")
    return unioned.groupBy(depth, "study", "site", _service_month()).agg(
        *counts, *(sum_amount(name).alias(name) for name in amount_filters)
    )


def _count_distinct_by_level(
    visits: DataFrame, entity_keys: list[str], output_column: str
) -> list[DataFrame]:
    """Return exact distinct counts of `entity_keys` by study, site and month, and at each higher rollup level."""
    # Encode each entity's active months at a site as bitmaps, one per 64-month block.
    month_bitmaps = (
        visits.filter(all_not_null(*entity_keys))
        .groupBy(
            *dict.fromkeys(["study", "site", *entity_keys]),
            F.expr("month - month % 64 AS first_month"),
        )
        .agg(F.expr("bit_or(shiftleft(1L, month % 64)) AS months"))
    )
    month_bitmaps = pin(month_bitmaps)
    active_months = month_bitmaps.selectExpr(
        "*", "explode(sequence(0, 63)) AS bit"
    ).filter("bit_get(months, bit) = 1")
    monthly = active_months.groupBy(
        "study", "site", F.expr("first_month + bit AS month")
    )
    return [
        monthly.agg(F.count("*").alias(output_column)),
        month_bitmaps.rollup("study", "site").agg(
            F.count_distinct(*entity_keys).alias(output_column)
        ),
    ]


def compute_site_status_by_month(ledger: DataFrame) -> DataFrame:
    """Compute visit counts by payment stage and exact entry lag quantiles for each site and month."""
    stages = {
        "sent_rows": is_sent(),
        "payable_rows": is_payable(),
        "unconfirmed_rows": is_unsent() & ~is_confirmed(),
        "unclear_rows": ~is_sent() & ~is_unsent(),
    }
    histogram = (
        ledger.filter(all_not_null("site", "performed_on"))
        .groupBy("site", month_index().alias("month"), entry_lag_days().alias("lag"))
        .agg(
            F.count("entered_at").alias("lags"),
            *(F.count_if(condition).alias(name) for name, condition in stages.items()),
        )
    )
    cumulative_window = Window.partitionBy("site", "month").orderBy("lag")
    full_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    cumulative = histogram.withColumns(
        {
            "reached": F.sum("lags").over(cumulative_window),
            "all_lags": F.sum("lags").over(full_window),
        }
    )
    monthly = cumulative.groupBy("site", "month").agg(
        *(F.sum(name).alias(name) for name in stages),
        F.expr("min(lag) FILTER (WHERE 2 * reached >= all_lags) AS median_lag"),
        F.expr("min(lag) FILTER (WHERE 10 * reached >= 9 * all_lags) AS p90_lag"),
    )
    return monthly.select("site", _service_month(), *stages, "median_lag", "p90_lag")


def compute_payable_aging(ledger: DataFrame, run_date: dt.date) -> DataFrame:
    """Split each payee's amount due into aging buckets by days from the visit date to `run_date`."""
    age = F.datediff(F.lit(run_date), "performed_on")

    def is_in_age_band(low: int | None, high: int | None) -> Column:
        return (
            age <= high
            if low is None
            else age >= low if high is None else age.between(low, high)
        )

    return (
        ledger.filter(is_billed())
        .groupBy("payee")
        .agg(
            *(
                sum_amount(where=is_in_age_band(*band)).alias(name)
                for name, band in AGE_BANDS.items()
            ),
            sum_amount().alias("amount_due"),
            F.min("performed_on").alias("oldest_visit"),
        )
    )


def compute_monthly_earnings(ledger: DataFrame) -> DataFrame:
    """Compute each payee's monthly earnings, with previous calendar month and year-to-date totals."""
    monthly = _aggregate_earnings(ledger, "payee", "month")
    previous_month_window = (
        Window.partitionBy("payee").orderBy("month").rangeBetween(-1, -1)
    )
    ytd_window = Window.partitionBy("payee", F.expr("month DIV 12")).orderBy("month")
    return monthly.select(
        "payee",
        _service_month(),
        "visit_count",
        "earned",
        F.coalesce(F.first("earned").over(previous_month_window), F.lit(0))
        .cast(AMOUNT)
        .alias("previous_month"),
        F.sum("earned").over(ytd_window).cast(AMOUNT).alias("year_to_date"),
    )


def get_top_payees(ledger: DataFrame, top_n: int = 5) -> DataFrame:
    """Return the `top_n` payees by earnings in each study, with their share of the study's total fees."""
    earnings = _aggregate_earnings(ledger, "study", "payee")
    # Spark applies the rank limit before and after the shuffle, so even a large study shuffles few rows per task.
    rank = F.row_number().over(
        Window.partitionBy("study").orderBy(F.desc("earned"), "payee")
    )
    top_payees = earnings.withColumn("place", rank).filter(F.col("place") <= top_n)
    study_totals = _aggregate_earnings(ledger, "study").selectExpr(
        "study", "earned AS study_total"
    )
    return top_payees.join(study_totals, "study").selectExpr(
        "study",
        "place",
        "payee",
        "visit_count",
        "earned",
        "try_divide(double(earned), double(study_total)) AS share",
    )


def infer_fee_periods(ledger: DataFrame) -> DataFrame:
    """Infer a fee schedule by grouping successive months in which a service has the same most frequent fee."""
    service_keys = ["site", "study", "service_type"]
    fee_counts = (
        ledger.filter(all_not_null(*service_keys, "performed_on") & (F.col("fee") > 0))
        .groupBy(*service_keys, month_index().alias("month"), "fee")
        .agg(F.count("*").alias("visits"))
    )
    modal_fee = F.min(F.struct(-F.col("visits"), "fee"))["fee"].alias("fee")
    monthly = fee_counts.groupBy(*service_keys, "month").agg(
        modal_fee, F.sum("visits").alias("visits")
    )
    service_window = Window.partitionBy(service_keys).orderBy("month")
    monthly = monthly.withColumn("previous_fee", F.lag("fee").over(service_window))
    monthly = monthly.withColumn(
        "period", F.count_if(F.col("fee") != F.col("previous_fee")).over(service_window)
    )
    periods = monthly.groupBy(*service_keys, "period").agg(
        format_month_index(F.min("month")).alias("first_month"),
        format_month_index(F.max("month")).alias("last_month"),
        F.min("fee").alias("fee"),
        F.min_by("previous_fee", "month").alias("previous_fee"),
        F.sum("visits").alias("visit_count"),
    )
    return periods.drop("period")


def participant_timeline(ledger: DataFrame) -> DataFrame:
    """Return each participant's numbered visit days, with the gap in days, services, daily cost and cumulative cost."""
    participant_keys = ["study", "participant_id"]
    day_keys = [*participant_keys, "performed_on"]
    visits = ledger.filter(is_confirmed() & all_not_null(*day_keys)).select(
        *day_keys, "row_id", "service_type", "fee"
    )
    split_specs = [(day_keys, ["row_id"]), (participant_keys, ["performed_on"])]
    day_splitter, participant_splitter = build_skew_splitters(visits, split_specs)
    unskewed_timeline = _build_timeline(
        visits.filter(~participant_splitter.is_hot),
        *(build_noop_splitter(*spec) for spec in split_specs),
    )
    if not participant_splitter.has_hot_groups:
        return unskewed_timeline
    return unskewed_timeline.union(
        _build_timeline(
            materialize_to_parquet(visits.filter(participant_splitter.is_hot)),
            day_splitter,
            participant_splitter,
        )
    )


def _build_timeline(
    visits: DataFrame, day_splitter: SkewSplitter, participant_splitter: SkewSplitter
) -> DataFrame:
    pre_aggregated = participant_splitter.spread(
        day_splitter.condense(visits, lists=["service_type"], sums=["fee"])
    )
    daily = pre_aggregated.groupBy(*participant_splitter.keys, "performed_on").agg(
        ordered_concat_aggs("row_id", ["service_type"])["service_type"].alias(
            "services"
        ),
        sum_amount().alias("day_cost"),
    )
    if participant_splitter.has_hot_groups:
        daily = materialize_to_parquet(daily)
    daily = participant_splitter.running_totals(
        daily, day_no=F.lit(1), cost_to_date=F.col("day_cost")
    )
    return participant_splitter.previous(
        daily, "day_before", F.col("performed_on")
    ).selectExpr(
        *day_splitter.group,
        "day_no",
        "datediff(performed_on, day_before) AS gap_days",
        "services",
        "day_cost",
        f"CAST(cost_to_date AS {AMOUNT})",
    )


def estimate_late_entry_accrual(
    ledger: DataFrame, cut_off: dt.date, horizon: int = 12
) -> DataFrame:
    """Return the fees booked before `cut_off` and the expected total including late entries, by site and month.

    Uses the chain-ladder method: recent months are scaled by development factors estimated from the site's
    older months, for up to `horizon` months of development.
    """
    delay = F.least(
        F.greatest(month_index(entry_date()) - month_index(), F.lit(0)),
        F.lit(horizon + 1),
    )
    is_booked = (
        F.isnotnull("site")
        & (F.col("fee") > 0)
        & (F.col("performed_on") < cut_off)
        & (entry_date() < cut_off)
    )
    triangle = ledger.filter(is_booked).groupBy(
        "site", month_index().alias("month"), delay.alias("delay")
    )
    cumulative_fees = [
        F.expr(f"sum(IF(delay <= {lag}, double(fee), 0)) AS by_{lag}")
        for lag in range(horizon + 1)
    ]
    monthly = (
        triangle.agg(F.sum("fee").alias("fee"))
        .repartition("site")
        .groupBy("site", "month")
        .agg(sum_amount().alias("booked"), *cumulative_fees)
    )
    age = f"({date_to_month_index(cut_off - dt.timedelta(days=1))} - month)"

    def build_development_factor(lag: int) -> str:
        numerator, denominator = (
            f"sum(IF({age} > {lag}, by_{max_lag}, 0)) OVER (PARTITION BY site)"
            for max_lag in (lag + 1, lag)
        )
        return f"IF({age} <= {lag}, coalesce(try_divide({numerator}, {denominator}), 1), 1)"

    expected_total = F.expr(
        f"double(booked) * {' * '.join(map(build_development_factor, range(horizon)))}"
    )
    return monthly.select(
        "site", _service_month(), "booked", expected_total.alias("expected_total")
    )


def _aggregate_earnings(ledger: DataFrame, *keys: str) -> DataFrame:
    return (
        get_earned_visits(ledger)
        .groupBy(*keys)
        .agg(F.count("*").alias("visit_count"), sum_amount().alias("earned"))
    )


def _service_month() -> Column:
    return format_month_index(F.col("month")).alias("service_month")
