"""Predict each entry's probability of confirmation so that the least likely can be followed up first."""

import datetime as dt
import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feewright.conventions import NO, YES
from feewright.functions.dates import entry_date, entry_lag_days
from feewright.models.effects import fit_effects, logistic, logistic_loss
from feewright.storage.workspace import pin

_FACTORS = ("site", "service_type", "lateness", "payee")


def confirmation_scores(ledger: DataFrame, learn_before: dt.date) -> DataFrame:
    """Predict the confirmation probability of visits entered on or after `learn_before`, training on earlier ones.

    The model sums log-odds effects for site, service, entry lag and payee.
    """
    flag = F.col("confirmed")
    visits = ledger.withColumns(
        {
            "is_confirmed": F.when(flag.isin(YES, NO), flag == YES),
            "lateness": F.floor(F.log2(F.greatest(entry_lag_days(), F.lit(0)) + 1)),
        }
    )
    train_df = visits.filter(
        F.isnotnull("is_confirmed") & (entry_date() < learn_before)
    )
    train_stats = pin(
        train_df.groupBy(*_FACTORS).agg(
            F.count("*").alias("cases"), F.count_if("is_confirmed").alias("outcome")
        )
    )
    n_confirmed, n_rejected = train_stats.selectExpr(
        "sum(outcome)", "sum(cases - outcome)"
    ).first()
    scoring_df = visits.filter(entry_date() >= learn_before).select(
        "row_id", "is_confirmed", *_FACTORS
    )
    if n_confirmed is None:
        return scoring_df.selectExpr("row_id", "is_confirmed", "0D AS score").filter(
            "false"
        )

    intercept = math.log((n_confirmed + 0.5) / (n_rejected + 0.5))
    model = fit_effects(
        train_stats,
        intercept,
        [[name] for name in _FACTORS],
        logistic_loss,
        shrinkage=10.0,
        max_step=2.0,
    )
    return model.score(scoring_df).select(
        "row_id", "is_confirmed", logistic(F.col("score")).alias("score")
    )
