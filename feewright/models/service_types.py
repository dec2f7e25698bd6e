"""Predict the service type of visits that cannot be paid without one."""

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feewright.functions.dates import entry_date
from feewright.storage.workspace import prepare_skew_join_lookup, pin

# Log scores are summed as fixed-point integers (thousandths), so results do not depend on summation order.
_UNIT = 1_000
# Smoothing pseudo-count per feature, in visits, distributed according to the service type priors.
_SMOOTHING = 2.0


def suggest_service_types(ledger: DataFrame, learn_before: dt.date) -> DataFrame:
    """Predict a `suggested_type` and `confidence` for visits with no type or entered on or after `learn_before`.

    Uses naive Bayes over a few features per visit. Counts are stored in a DataFrame, so the model can be any size.
    """
    training_visits = ledger.filter(
        F.isnotnull("service_type") & (entry_date() < learn_before)
    )
    visits_to_score = ledger.filter(
        F.isnull("service_type") | (entry_date() >= learn_before)
    )
    counts = pin(
        training_visits.select(F.col("service_type").alias("guess"), _hash_features())
        .groupBy("clue", "guess")
        .count()
    )
    priors = counts.groupBy("guess").agg(F.sum("count").alias("overall"))
    priors = prepare_skew_join_lookup(
        priors.withColumn(
            "prior", F.col("overall") / counts.agg(F.sum("count")).scalar()
        )
    )
    feature_weights = counts.join(priors, "guess").selectExpr(
        "clue",
        "guess",
        f"bigint({_UNIT} * ln(prior)) AS prior",
        f"bigint({_UNIT} * ln(1 + count / ({_SMOOTHING} * prior))) AS lift",
    )
    scores = (
        visits_to_score.select("row_id", "service_type", _hash_features())
        .join(prepare_skew_join_lookup(feature_weights), "clue", "left")
        .repartition("row_id")
        .groupBy("row_id", "service_type", "guess")
        .agg(F.expr("max(prior) + sum(lift) AS score"))
    )
    predictions = scores.groupBy("row_id", "service_type").agg(
        F.expr("min(struct(-score, guess)) FILTER (WHERE guess IS NOT NULL) AS best"),
        F.expr(
            f"round(max(exp(score / {_UNIT})) / sum(exp(score / {_UNIT})), 6) AS confidence"
        ),
    )
    # Fall back to the most frequent service type when none of a visit's features were seen in training.
    most_frequent = priors.orderBy(F.desc("prior"), "guess").first()
    suggestions = predictions.selectExpr(
        "row_id", "service_type", "best.guess AS suggested_type", "confidence"
    )
    if most_frequent is None:
        return suggestions.filter("false")
    return suggestions.fillna(
        {"suggested_type": most_frequent.guess, "confidence": most_frequent.prior}
    )


def _hash_features() -> Column:
    fee_bucket = F.round(F.log("fee") * 8)
    features = {
        "label": [F.regexp_replace("visit_label", r"\P{L}+", "")],
        "price": ["study", "site", "fee"],
        "price_range": ["study", fee_bucket],
        "payee": ["payee"],
    }
    return F.explode(
        F.array(
            *(F.xxhash64(F.lit(name), *columns) for name, columns in features.items())
        )
    ).alias("clue")
