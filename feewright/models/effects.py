"""Additive model over categorical features: a row's score is the intercept plus one learned effect per factor.

Site, study and payee cardinality grows with the ledger, so effects are joined from lookup tables, not one-hot encoded.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feewright.storage.workspace import prepare_skew_join_lookup

# Maps the current score to the negative gradient and Hessian of the loss for an aggregated row.
Loss = Callable[[Column], tuple[Column, Column]]


def squared_loss(score: Column) -> tuple[Column, Column]:
    """Return the negative gradient and Hessian for `cases` observations whose values sum to `outcome`."""
    return F.col("outcome") - F.col("cases") * score, F.col("cases")


def logistic_loss(score: Column) -> tuple[Column, Column]:
    """Return the negative gradient and Hessian for `outcome` successes in `cases` trials. `score` is in log-odds."""
    probability = logistic(score)
    return F.col("outcome") - F.col("cases") * probability, F.col(
        "cases"
    ) * probability * (1 - probability)


def logistic(score: Column) -> Column:
    return 1 / (1 + F.exp(-score))


@dataclass(frozen=True)
class AdditiveModel:
    base: float
    effects: tuple[tuple[Sequence[str], DataFrame], ...] = ()

    def score(self, df: DataFrame) -> DataFrame:
        """Add a `score` column. Null is treated as a regular category, and unseen categories have no effect."""
        scored = df.withColumn("score", F.lit(self.base))
        for factor, effects in self.effects:
            joined = scored.withColumn("_category", F.xxhash64(*factor)).join(
                effects, "_category", "left"
            )
            scored = joined.selectExpr(
                *df.columns, "score + coalesce(_effect, 0) AS score"
            )
        return scored


def fit_effects(
    train_stats: DataFrame,
    intercept: float,
    factors: Sequence[Sequence[str]],
    loss: Loss,
    shrinkage: float,
    max_step: float,
) -> AdditiveModel:
    """Fit the `factors` sequentially, each with one Newton step on the residuals of the previous factors.

    `shrinkage` is the L2 regularization strength, which shrinks the effects of rare categories towards zero.
    """
    model = AdditiveModel(intercept)
    residual, hessian = loss(F.col("score"))
    step = F.greatest(
        F.least(F.sum(residual) / (F.sum(hessian) + shrinkage), F.lit(max_step)),
        F.lit(-max_step),
    )
    for factor in factors:
        categories = model.score(train_stats).groupBy(
            F.xxhash64(*factor).alias("_category")
        )
        effects = prepare_skew_join_lookup(categories.agg(step.alias("_effect")))
        model = AdditiveModel(intercept, (*model.effects, (factor, effects)))
    return model
