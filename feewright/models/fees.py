"""Estimate site price premiums and impute missing visit fees."""

import datetime as dt
import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feewright.functions.dates import entry_date, month_index
from feewright.functions.flags import all_not_null
from feewright.models.effects import fit_effects, squared_loss
from feewright.schema import FEE
from feewright.storage.workspace import prepare_skew_join_lookup, pin

_PRICE_LIST_KEYS = ["site", "study", "service_type"]
_FEE_FACTORS = (
    ["kind"],
    ["year"],
    ["site"],
    ["study", "kind"],
    ["site", "study", "kind"],
)
_LOWEST_FEE, _HIGHEST_FEE = 0.01, 9e15
_MAX_BROADCAST_MEANS = 200_000


def site_premiums(ledger: DataFrame, iterations: int = 10) -> DataFrame:
    """Estimate each site's fee multiplier relative to other sites for the same study, service and year.

    Log fees are decomposed into item and site effects by alternating least squares. The ledger is scanned
    once; the iterations run on one aggregated row per site and item.
    """
    priced = ledger.filter(
        all_not_null(*_PRICE_LIST_KEYS, "performed_on") & (F.col("fee") > 0)
    )
    item = F.struct("study", "service_type", F.year("performed_on")).alias("item")
    totals = pin(
        priced.groupBy("site", item).agg(
            F.count("*").alias("visits"), F.sum(F.log("fee")).alias("log_fees")
        )
    )
    cardinality = totals.agg(
        *(
            F.approx_count_distinct(F.xxhash64(key)).alias(key)
            for key in ("site", "item")
        )
    ).first()

    def update_effects(
        group_key: str, join_key: str, other_effects: DataFrame
    ) -> DataFrame:
        if cardinality[join_key] <= _MAX_BROADCAST_MEANS:
            other_effects = F.broadcast(other_effects)
        else:
            other_effects = prepare_skew_join_lookup(other_effects)
        mean_residual = F.expr("sum(log_fees - visits * mean) / sum(visits) AS mean")
        return (
            totals.join(other_effects, join_key).groupBy(group_key).agg(mean_residual)
        )

    sites = totals.groupBy("site").agg(F.sum("visits").alias("visit_count"))
    effects = sites.selectExpr("site", "0D AS mean")
    for _ in range(iterations):
        effects = pin(
            update_effects("site", "item", update_effects("item", "site", effects))
        )
    return sites.join(effects, "site").selectExpr(
        "site", "visit_count", "exp(mean) AS premium"
    )


def estimate_fees(ledger: DataFrame, learn_before: dt.date) -> DataFrame:
    """Return an `estimated_fee` for visits that have no fee or were entered on or after `learn_before`.

    If all earlier entries for the same site, study, service and month have the same fee, that fee is used.
    Otherwise the estimate is the product of learned service, year, site and study effects.
    """
    # Use the letters of the visit label as a proxy when the service type is missing.
    service_key = F.coalesce(
        "service_type", F.regexp_replace("visit_label", r"\P{L}+", "")
    )
    visits = ledger.withColumns(
        {"kind": service_key, "month": month_index(), "year": F.year("performed_on")}
    )
    train_df = visits.filter((F.col("fee") > 0) & (entry_date() < learn_before))
    scoring_df = visits.filter(F.isnull("fee") | (entry_date() >= learn_before))
    group_keys = [*_PRICE_LIST_KEYS, "kind", "year", "month"]
    train_stats = train_df.groupBy(group_keys).agg(
        F.count("*").alias("cases"),
        F.sum(F.log("fee")).alias("outcome"),
        F.when(F.min("fee") == F.max("fee"), F.min("fee")).alias("agreed_fee"),
    )
    train_stats = pin(train_stats)
    intercept = train_stats.selectExpr("sum(outcome) / sum(cases)").first()[0]
    if intercept is None:
        return scoring_df.selectExpr("row_id", "fee", "fee AS estimated_fee").filter(
            "false"
        )

    model = fit_effects(
        train_stats,
        intercept,
        _FEE_FACTORS,
        squared_loss,
        shrinkage=1.0,
        max_step=math.inf,
    )
    fee_lookup = train_stats.filter("agreed_fee IS NOT NULL").select(
        *group_keys, "agreed_fee"
    )
    scored = model.score(scoring_df.select("row_id", "fee", *group_keys)).join(
        fee_lookup, group_keys, "left"
    )
    predicted_fee_sql = (
        f"CAST(least(greatest(exp(score), {_LOWEST_FEE}), {_HIGHEST_FEE}) AS {FEE})"
    )
    return scored.selectExpr(
        "row_id", "fee", f"coalesce(agreed_fee, {predicted_fee_sql}) AS estimated_fee"
    )
