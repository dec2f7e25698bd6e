"""Toxicity scoring with non-negative positive-unlabelled learning (Kiryo, Niu, du Plessis and Sugiyama, NeurIPS 2017).

Moderation yields confirmed toxic texts but no confirmed clean ones. Unlabelled text is a mix of both, with toxic
fraction `prior`, so the loss on clean text is estimated as the loss on unlabelled text minus `prior` times the loss
on toxic text. That estimate turns negative once a model overfits its positives, so it is clamped at zero.

The model is logistic over term-presence features. Spark computes document frequencies on deduplicated texts, since
duplicates add no evidence. The vocabulary contains every discriminative term, which can only raise a score, plus the
most frequent terms as context: these capture language and register, and can shift a score slightly in either
direction. All unlabelled texts are then split into shards. Each shard trains a classifier in NumPy against the
positives, and the classifiers are averaged.
"""

import functools
import math
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feewright.llm.batches import sigmoid, make_text_udf
from feewright.llm.columns import sanitize_text
from feewright.llm.sampling import sample_keys, sample_rows
from feewright.llm.terms import document_frequencies, term_numbers
from feewright.session import heavy_task_count
from feewright.storage.workspace import prepare_skew_join_lookup, materialize_to_parquet

THRESHOLD = 0.3

_MIN_EVIDENCE = 2.5
_MOMENTUM = 0.9


@dataclass(frozen=True)
class TrainingConfig:
    """Training hyperparameters.

    max_positives: cap on positive examples; larger sets are hash-sampled. Unlabelled text is never sampled.
    context_terms: number of most frequent terms to include alongside the discriminative terms.
    shard_rows: target number of unlabelled texts per training shard.
    penalty: L1 penalty on discriminative term weights, scaled so that one missed positive costs 1.
    ridge: L2 penalty on context term weights (applied to half the squared weight), on the same scale.
    """

    max_positives: int = 50_000
    context_terms: int = 32
    shard_rows: int = 50_000
    steps: int = 500
    learning_rate: float = 2.0
    penalty: float = 0.1
    ridge: float = 100.0


@dataclass(frozen=True)
class ToxicityModel:
    """Logistic model: a text's log-odds of being toxic are `bias` plus the weights of the terms it contains."""

    weights: dict[str, float]
    bias: float

    def score(self, spark: SparkSession, text: str | Column) -> Column:
        """Return a toxicity score in [0, 1]. Null or empty text is scored as having no known terms."""
        return make_text_udf(spark, self._scores, "double")(text)

    def _scores(self, texts: pa.Array) -> np.ndarray:
        term_ids = term_numbers(list(self.weights), texts)
        weights = np.fromiter(self.weights.values(), float)[term_ids.values.to_numpy()]
        return sigmoid(
            self.bias
            + np.bincount(
                term_ids.value_parent_indices().to_numpy(), weights, len(texts)
            )
        )


def score_toxicity(
    docs: DataFrame,
    model: ToxicityModel,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return the id and `score` of every row, including duplicate rows and rows with null ids."""
    return docs.select(
        id_column, model.score(docs.sparkSession, text_column).alias("score")
    )


def drop_toxic(
    docs: DataFrame,
    model: ToxicityModel,
    threshold: float = THRESHOLD,
    text_column: str = "text",
) -> DataFrame:
    """Keep the rows that score below `threshold`. Requires no shuffle."""
    return docs.filter(model.score(docs.sparkSession, text_column) < threshold)


def train_from_labels(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> ToxicityModel:
    """Train on `docs` (doc_id, text), given `labels` (doc_id, toxic) for a random sample of them.

    Documents labelled 1 are the positives, and all documents form the unlabelled set. Labels of 0 are only used to
    estimate the prior. Null labels are ignored, and a document with multiple labels takes the maximum.
    """
    doc_labels = (
        labels.dropna(subset=["doc_id", "toxic"])
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
    )
    prior, n_positives = doc_labels.agg(
        F.avg("toxic"), F.count_if(F.col("toxic") == 1)
    ).first()
    positive_ids = sample_keys(
        doc_labels.filter("toxic = 1").select("doc_id"),
        n_positives,
        config.max_positives,
    )
    return train(
        docs.join(F.broadcast(positive_ids), "doc_id", "semi"),
        docs,
        prior or 0.0,
        config,
    )


def train(
    positives: DataFrame,
    unlabelled: DataFrame,
    prior: float,
    config: TrainingConfig = TrainingConfig(),
    text_column: str = "text",
) -> ToxicityModel:
    """Train on confirmed toxic texts and unlabelled texts whose toxic fraction is `prior`.

    If either input is empty or there are no discriminative terms, the model scores every text as `prior`.
    """
    if not 0 <= prior <= 1:
        raise ValueError(f"the prior is a share from 0 to 1, not {prior}")
    spark = unlabelled.sparkSession
    prior = min(max(prior, 1e-6), 1 - 1e-6)
    unlabelled = unlabelled.select(sanitize_text(text_column).alias("text"))
    positives = sample_rows(
        positives.select(sanitize_text(text_column).alias("text")), config.max_positives
    )
    n_unlabelled = unlabelled.count()
    toxic_corpus = _deduplicate_texts(positives)
    corpus = _deduplicate_texts(unlabelled)
    corpus_freqs = materialize_to_parquet(document_frequencies(corpus, "usual"))
    discriminative = n_unlabelled and _select_discriminative_terms(
        toxic_corpus, corpus_freqs, toxic_corpus.count() / corpus.count(), prior
    )
    if not discriminative:
        return ToxicityModel({}, math.log(prior / (1 - prior)))

    most_frequent = corpus_freqs.orderBy(F.desc("usual"), "term").take(
        config.context_terms
    )
    terms = list(dict.fromkeys([*discriminative, *(row.term for row in most_frequent)]))
    encode = make_text_udf(spark, functools.partial(term_numbers, terms), "array<int>")
    positive_features = positives.select(encode("text").alias("terms")).toArrow()[
        "terms"
    ]
    positive_features = spark.sparkContext.broadcast(
        _TermMatrix(positive_features, len(terms))
    )

    def fit_shard(shard: pa.Table) -> pa.Table:
        shard_features = _TermMatrix(shard["terms"], len(terms))
        weights = _fit_classifier(
            positive_features.value, shard_features, len(discriminative), prior, config
        )
        return pa.table(
            {
                "number": np.arange(len(weights)),
                "weight": weights * shard.num_rows / n_unlabelled,
            }
        )

    # Shard by row position so duplicate texts are spread across shards, and materialize that before the shuffle.
    shard_id = F.pmod(
        F.xxhash64(F.monotonically_increasing_id()),
        F.lit(math.ceil(n_unlabelled / config.shard_rows)),
    )
    encoded = materialize_to_parquet(
        unlabelled.select(encode("text").alias("terms"), shard_id.alias("shard"))
    )
    shards = encoded.repartition(heavy_task_count(spark), "shard").groupBy("shard")
    shard_weights = shards.applyInArrow(fit_shard, "number long, weight double")
    *weights, bias = (
        weight
        for _, weight in sorted(shard_weights.groupBy("number").sum("weight").collect())
    )
    return ToxicityModel(
        {term: weight for term, weight in zip(terms, weights) if weight}, bias
    )


class _TermMatrix:
    """Sparse binary document-term matrix with a trailing bias column. Duplicate rows are stored once."""

    def __init__(self, rows: pa.ChunkedArray, n_terms: int):
        # Pack rows as bytes: a row may have thousands of terms, and Python integers would use ten times the memory.
        row_counts = Counter(
            row.values.to_numpy().tobytes() + np.int32(n_terms).tobytes()
            for row in rows
        )
        unique_rows = [
            (np.frombuffer(packed, np.int32), count)
            for packed, count in sorted(row_counts.items())
        ]
        self.count, self.width = len(rows), n_terms + 1
        self.shares = np.array([count for _, count in unique_rows]) / len(rows)
        self._sizes = np.array([len(term_ids) for term_ids, _ in unique_rows])
        self._starts = np.cumsum(self._sizes) - self._sizes
        self._columns = np.concatenate(
            [term_ids for term_ids, _ in unique_rows], dtype=np.intp
        )

    def margins(self, weights: np.ndarray) -> np.ndarray:
        return np.add.reduceat(weights.take(self._columns), self._starts)

    def column_means(self, row_values: np.ndarray) -> np.ndarray:
        return np.bincount(
            self._columns, np.repeat(self.shares * row_values, self._sizes), self.width
        )

    def leverage(self, scores: np.ndarray) -> np.ndarray:
        """Return, per column, the sensitivity of the mean score to raising all the weights of its rows together.

        Row sizes are combined by harmonic mean, so short texts dominate the estimate for any term they contain.
        """
        slopes = scores * (1 - scores)
        per_term = self.column_means(slopes / self._sizes)
        return np.divide(
            self.column_means(slopes) ** 2,
            per_term,
            out=np.zeros(self.width),
            where=per_term > 0,
        )


def _fit_classifier(
    positives: _TermMatrix,
    unlabelled: _TermMatrix,
    n_discriminative: int,
    prior: float,
    config: TrainingConfig,
) -> np.ndarray:
    """Fit the discriminative weights, context weights and bias by gradient descent on the non-negative risk

        prior * E_positives[(1 - p)^2] + max(0, E_unlabelled[p^2] - prior * E_positives[p^2]).

    The squared loss is bounded, as the estimator requires, and makes the score p a probability.
    """

    def expand_groups(*values: float) -> np.ndarray:
        return np.repeat(
            values, [n_discriminative, positives.width - n_discriminative - 1, 1]
        )

    l1 = config.penalty / positives.count
    l2 = config.ridge / positives.count
    # Context terms and the bias affect nearly every row, so they use smaller step sizes.
    step_size = config.learning_rate * expand_groups(
        1, 1 / (20 / prior + 5 * l2), prior
    )
    weights = expand_groups(0, 0, math.log(prior / (1 - prior)))
    velocity = 0
    for _ in range(config.steps):
        p = sigmoid(positives.margins(weights))
        u = sigmoid(unlabelled.margins(weights))
        gradient = (
            expand_groups(l1, 0, 0)
            + expand_groups(0, l2, 0) * weights
            - positives.column_means(2 * p * (1 - p) ** 2)
        )
        if unlabelled.shares @ u**2 > prior * positives.shares @ p**2:
            gradient += unlabelled.column_means(
                2 * u**2 * (1 - u)
            ) / prior - positives.column_means(2 * p**2 * (1 - p))
        # Near-duplicates of a long text raise thousands of weights at once. Undamped steps would saturate every text
        # that shares some of those terms at a score of 1, where the gradient vanishes and training cannot recover.
        damping = np.maximum(1, expand_groups(1, 0, 0) * positives.leverage(p))
        velocity = _MOMENTUM * velocity - step_size * gradient / damping
        weights = np.maximum(weights + velocity, expand_groups(0, -np.inf, -np.inf))
    return weights


def _deduplicate_texts(texts: DataFrame) -> DataFrame:
    """Deduplicate `text`, comparing only rows with a repeated hash. If those are few, the rest avoid a shuffle."""
    hashed = texts.withColumn("hash", F.xxhash64("text"))
    duplicate_hashes = prepare_skew_join_lookup(
        hashed.groupBy("hash").count().filter("count > 1").select("hash")
    )
    unique, candidates = (
        hashed.join(duplicate_hashes, "hash", how).select("text")
        for how in ("anti", "semi")
    )
    return unique.union(candidates.distinct())


def _select_discriminative_terms(
    positives: DataFrame, corpus_freqs: DataFrame, size_ratio: float, prior: float
) -> list[str]:
    """Return all terms that are overrepresented in the positives according to a Poisson likelihood ratio.

    Each term must occur in at least two positives, so the vocabulary does not grow with the unlabelled corpus.
    """
    counts = (
        document_frequencies(positives, "seen")
        .filter("seen > 1")
        .join(corpus_freqs, "term", "left")
    )
    observed = F.col("seen")
    expected = size_ratio * (F.coalesce("usual", F.lit(0)) + 1)
    log_likelihood_ratio = observed * F.log(observed / expected) - observed + expected
    # Even a term exclusive to toxic texts has a lift of only 1 / prior over the whole corpus.
    min_lift = min(2, prior**-0.5)
    discriminative = counts.filter(
        (observed > min_lift * expected) & (log_likelihood_ratio > _MIN_EVIDENCE)
    )
    return sorted(discriminative.select("term").toArrow()["term"].to_pylist())
