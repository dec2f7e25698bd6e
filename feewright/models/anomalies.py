"""Rank payees by how anomalous their billing is relative to the rest of the ledger."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feewright.functions.dates import entry_lag_days
from feewright.functions.flags import all_not_null, is_billed
from feewright.functions.money import sum_amount
from feewright.operators.ordering import build_skew_splitter
from feewright.schema import VISIT_KEY_COLUMNS
from feewright.storage.workspace import (
    prepare_skew_join_lookup,
    pin,
    materialize_to_parquet,
)

# Signals are one-sided: only high values are suspicious. Behavior signals are averaged over the payee's visits.
_BEHAVIOR_SIGNALS = ("overpricing", "daily_load", "repeats", "entry_delay")
SIGNALS = (*_BEHAVIOR_SIGNALS, "largest_markup")

# Smooth each payee's means with this many average visits, so that one error in three visits is not flagged.
_PRIOR_VISITS = 20
# Fees are compared with other payees' fees for the same item, at the first of these levels with enough visits.
_ITEM_LEVELS = (
    ("site", "study", "service_type", "year"),
    ("study", "service_type", "year"),
    ("service_type", "year"),
)
_MIN_VISITS = 3
# For a normal distribution, the 90th percentile lies this many standard deviations above the median.
_P90_Z_SCORE = 1.2816


def unusual_billing_scores(ledger: DataFrame) -> DataFrame:
    """Return each payee's robust z-scores for the `SIGNALS`, the combined `score` and the `review_rank`.

    - overpricing: the log markup of a fee over other payees' fees for the same site, study, service and year;
    - daily_load: the log of the payee's visit count on the same day;
    - repeats: the fraction of the payee's entries that are duplicates;
    - entry_delay: the log of the days from visit to entry;
    - largest_markup: the maximum overpricing among the fees that the next run would pay.

    `main_reason` names the strongest signal, and `amount_due` is what the next run would pay the payee.
    """
    signal_sums = pin(_aggregate_signals(ledger))
    global_means = signal_sums.selectExpr(
        *(
            f"coalesce(sum({name}) / sum(visit_count), 0) AS {name}"
            for name in _BEHAVIOR_SIGNALS
        )
    ).first()
    smoothed_count = F.col("visit_count") + _PRIOR_VISITS
    payees = signal_sums.withColumns(
        {
            name: (F.col(name) + _PRIOR_VISITS * global_means[name]) / smoothed_count
            for name in _BEHAVIOR_SIGNALS
        }
    )
    signal_stats = payees.agg(
        *(
            F.array_append(
                F.percentile_approx(name, [0.5, 0.9]), F.stddev_pop(name)
            ).alias(name)
            for name in SIGNALS
        )
    ).first()

    z_scores = {}
    for name in SIGNALS:
        median, p90, stddev = signal_stats[name] or (0.0, 0.0, 0.0)
        # When nearly all payees are alike, the percentile spread is near zero and alone would give unbounded z-scores.
        scale = max((p90 - median) / _P90_Z_SCORE, stddev / 2, 1e-9)
        z_scores[name] = F.round((F.col(name) - median) / scale, 3)
    sum_squares_sql = " + ".join(f"pow(greatest({name}, 0), 2)" for name in SIGNALS)
    signal_structs_sql = ", ".join(
        f"struct({name} AS z, '{name}' AS name)" for name in SIGNALS
    )
    scored = payees.withColumns(z_scores).selectExpr(
        "*",
        f"sqrt({sum_squares_sql}) AS score",
        "-score AS urgency",
        f"IF(score > 0, greatest({signal_structs_sql}).name, NULL) AS main_reason",
    )
    ranked = build_skew_splitter(scored, [], ["urgency", "payee"]).number(
        scored, "review_rank"
    )
    return ranked.select(
        "payee",
        "review_rank",
        "score",
        "main_reason",
        *SIGNALS,
        "visit_count",
        "amount_due",
    )


def _aggregate_signals(ledger: DataFrame) -> DataFrame:
    visits = ledger.filter(F.isnotnull("payee"))
    visit_signals = visits.groupBy("payee").agg(
        F.count("*").alias("visit_count"),
        sum_amount(where=is_billed()).alias("amount_due"),
        F.sum(F.log1p(F.greatest(entry_lag_days(), F.lit(0)))).alias("entry_delay"),
    )
    visit_key = F.when(all_not_null(*VISIT_KEY_COLUMNS), F.xxhash64(*VISIT_KEY_COLUMNS))
    daily_signals = (
        visits.filter(F.isnotnull("performed_on"))
        .groupBy("payee", "performed_on")
        .agg(
            F.count("*").alias("visits"),
            (F.count(visit_key) - F.count_distinct(visit_key)).alias("repeats"),
        )
        .groupBy("payee")
        .agg(
            F.expr("sum(visits * ln(visits)) AS daily_load"),
            F.expr("double(sum(repeats)) AS repeats"),
        )
    )
    return (
        visit_signals.join(daily_signals, "payee", "left")
        .join(_aggregate_markups(visits), "payee", "left")
        .fillna(0)
    )


def _aggregate_markups(visits: DataFrame) -> DataFrame:
    priced = visits.filter(
        all_not_null("site", "study", "service_type", "performed_on")
        & (F.col("fee") > 0)
    )
    fees = priced.withColumn("year", F.year("performed_on")).groupBy(
        "payee", *_ITEM_LEVELS[0], "fee"
    )
    fees = joined = materialize_to_parquet(
        fees.agg(
            F.count("*").alias("visits"), F.bool_or(is_billed()).alias("is_billed")
        )
    )
    baseline_columns = [f"typical_{level}" for level in range(len(_ITEM_LEVELS))]
    for column, item_keys in zip(baseline_columns, _ITEM_LEVELS):
        joined = joined.join(
            _leave_one_out_log_fee(fees, list(item_keys), column),
            ["payee", *item_keys],
            "left",
        )
    markup = F.greatest(F.log("fee") - F.coalesce(*baseline_columns), F.lit(0.0))
    return joined.groupBy("payee").agg(
        F.sum(F.col("visits") * markup).alias("overpricing"),
        F.max(F.when(F.col("is_billed"), markup)).alias("largest_markup"),
    )


def _leave_one_out_log_fee(
    fees: DataFrame, item_keys: list[str], output_column: str
) -> DataFrame:
    """Return the mean log fee per payee and item, excluding the payee's own visits so they cannot bias the baseline."""
    sums = [F.sum("visits"), F.sum(F.col("visits") * F.log("fee"))]
    payee_totals = (
        fees.groupBy("payee", *item_keys)
        .agg(*sums)
        .toDF("payee", *item_keys, "own_visits", "own_sum")
    )
    item_totals = prepare_skew_join_lookup(
        fees.groupBy(item_keys).agg(*sums).toDF(*item_keys, "all_visits", "all_sum")
    )
    eligible = payee_totals.join(item_totals, item_keys).filter(
        f"all_visits - own_visits >= {_MIN_VISITS}"
    )
    return eligible.selectExpr(
        "payee",
        *item_keys,
        f"(all_sum - own_sum) / (all_visits - own_visits) AS {output_column}",
    )
