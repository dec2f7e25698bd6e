"""PII detection by weak supervision (Dawid and Skene, 1979; Ratner et al., 2016). No labeled data is needed.

Regex, gazetteer and context labelers vote on every candidate span in the corpus. Spark counts each pattern of votes
and features; the number of distinct patterns stays small regardless of corpus size. Expectation-maximization over
those counts estimates each labeler's reliability and, from that, the probability that each pattern is PII.
A logistic span classifier is then trained on these soft labels and applied to every text.

Base spans (email addresses, IPv4 addresses, card numbers that pass the Luhn check and international phone numbers)
are always kept. The classifier only adds spans.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feewright.llm.batches import sigmoid, make_text_udf
from feewright.llm.pii_labelers import (
    KINDS,
    LABELERS,
    Candidate,
    find_candidates,
    build_mention,
)

THRESHOLD = 0.5

_SPANS_SCHEMA = (
    "array<struct<kind: string, start: int, end: int, base: boolean, score: double>>"
)
_NUM_LENGTH_BUCKETS = 4
# Prior reliability of each labeler, and the strength of that prior as a pseudo-count of votes.
_PRIOR_RELIABILITY, _PRIOR_VOTES = 0.8, 20
# Soft label for a candidate on which every labeler abstains.
_UNSUPPORTED = 0.02
_RIDGE_PENALTY = 0.5


class Span(NamedTuple):
    kind: str
    start: int
    end: int
    base: bool
    score: float


@dataclass(frozen=True)
class PiiModel:
    """The estimated accuracy of each labeler and the weights of the span classifier."""

    reliabilities: dict[str, float]
    weights: np.ndarray

    def spans(self, text: str, threshold: float = THRESHOLD) -> list[Span]:
        """Return the PII spans in `text`, sorted by kind and start offset.

        Base spans are always kept. Others must score above `threshold` and not overlap a selected base or
        higher-scoring span.
        """
        spans = list(find_candidates(text))
        if not spans:
            return []
        scores = sigmoid(
            _build_features(
                np.array([_build_vote_pattern(text, span) for span in spans])
            )
            @ self.weights
        )
        eligible = (
            Span(*span, score)
            for span, score in zip(spans, scores.tolist())
            if span.base or score > threshold
        )
        covered, selected = bytearray(len(text)), []
        for span in sorted(eligible, key=lambda span: (not span.base, -span.score)):
            if span.base or not any(covered[span.start : span.end]):
                covered[span.start : span.end] = b"\1" * (span.end - span.start)
                selected.append(span)
        return sorted(selected, key=lambda span: (KINDS.index(span.kind), span.start))

    def redact(self, text: str, threshold: float = THRESHOLD) -> str:
        """Replace each span with a placeholder such as `[EMAIL]`. Overlapping spans share the first placeholder."""
        parts, cursor = [], 0
        for span in sorted(
            self.spans(text, threshold), key=lambda span: (span.start, -span.end)
        ):
            if span.start >= cursor:
                parts += [text[cursor : span.start], f"[{span.kind.upper()}]"]
            cursor = max(cursor, span.end)
        return "".join([*parts, text[cursor:]])


def train(docs: DataFrame, text_column: str = "text") -> PiiModel:
    """Train a PII model on all candidate spans. If there are none, every labeler keeps its prior reliability."""

    def extract_patterns(texts: pa.Array) -> list[list[tuple[int, ...]]]:
        return [
            [_build_vote_pattern(text, span) for span in find_candidates(text)]
            for text in texts.to_pylist()
        ]

    patterns_udf = make_text_udf(
        docs.sparkSession, extract_patterns, "array<array<tinyint>>"
    )
    rows = sorted(
        docs.select(F.explode(patterns_udf(text_column)).alias("seen"))
        .groupBy("seen")
        .count()
        .collect()
    )
    patterns = np.array([pattern for pattern, _ in rows], np.int64).reshape(
        -1, 2 + len(LABELERS)
    )
    counts = np.array([count for _, count in rows], np.float64)
    reliabilities, labels = estimate_reliabilities(patterns[:, 2:], counts)
    # Initialize from the label model's weights so that the classifier can also score unseen patterns.
    prior = np.concatenate(
        [
            np.full(len(KINDS), -1.0),
            np.zeros(_NUM_LENGTH_BUCKETS),
            _log_odds(reliabilities),
        ]
    )
    weights = _fit_logistic(_build_features(patterns), labels, np.log1p(counts), prior)
    return PiiModel(
        {
            labeler.__name__: value
            for labeler, value in zip(LABELERS, reliabilities.tolist())
        },
        weights,
    )


def find_pii(
    docs: DataFrame,
    model: PiiModel,
    threshold: float = THRESHOLD,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each row's id and `spans` (kind, start, end, base, score). Duplicates are kept; null text has no spans."""
    spans_udf = make_text_udf(
        docs.sparkSession,
        lambda texts: [model.spans(text, threshold) for text in texts.to_pylist()],
        _SPANS_SCHEMA,
    )
    return docs.select(id_column, spans_udf(text_column).alias("spans"))


def redact_pii(
    docs: DataFrame,
    model: PiiModel,
    threshold: float = THRESHOLD,
    text_column: str = "text",
) -> DataFrame:
    """Replace PII in each row's text with placeholders. Null text stays null."""
    redact_udf = make_text_udf(
        docs.sparkSession,
        lambda texts: [model.redact(text, threshold) for text in texts.to_pylist()],
        "string",
    )
    return docs.withColumn(
        text_column, F.when(F.col(text_column).isNotNull(), redact_udf(text_column))
    )


def estimate_reliabilities(
    votes: np.ndarray, counts: np.ndarray, n_iter: int = 200
) -> tuple[np.ndarray, np.ndarray]:
    """Estimate each labeler's accuracy and each row's probability of being PII using EM.

    Row i of `votes` occurred `counts[i]` times. Rows with a single vote say nothing about that labeler's accuracy, so
    they are excluded from the accuracy estimate.
    """
    num_votes = (votes != 0).sum(axis=1)
    row_weights = counts * (num_votes > 1)
    reliabilities = np.full(votes.shape[1], _PRIOR_RELIABILITY)
    for _ in range(n_iter):
        posterior = sigmoid(votes @ _log_odds(reliabilities))
        expected_correct = (row_weights * posterior) @ (votes > 0) + (
            row_weights * (1 - posterior)
        ) @ (votes < 0)
        estimate = (expected_correct + _PRIOR_VOTES * _PRIOR_RELIABILITY) / (
            row_weights @ (votes != 0) + _PRIOR_VOTES
        )
        # Constrain every labeler to be better than chance to prevent label switching.
        reliabilities = np.clip(estimate, 0.55, 0.99)
    return reliabilities, np.where(
        num_votes > 0, sigmoid(votes @ _log_odds(reliabilities)), _UNSUPPORTED
    )


def _build_vote_pattern(text: str, span: Candidate) -> tuple[int, ...]:
    """Encode a span as its kind, length bucket and labeler votes. At most about 74,000 patterns are possible."""
    mention = build_mention(text, span)
    length_bucket = min(len(mention.value) // 10, _NUM_LENGTH_BUCKETS - 1)
    return (
        KINDS.index(span.kind),
        length_bucket,
        *[labeler(mention) for labeler in LABELERS],
    )


def _build_features(patterns: np.ndarray) -> np.ndarray:
    kinds = patterns[:, :1] == np.arange(len(KINDS))
    lengths = patterns[:, 1:2] == np.arange(_NUM_LENGTH_BUCKETS)
    return np.concatenate([kinds, lengths, patterns[:, 2:]], axis=1)


def _fit_logistic(
    features: np.ndarray,
    labels: np.ndarray,
    sample_weight: np.ndarray,
    prior: np.ndarray,
) -> np.ndarray:
    """Minimize weighted cross-entropy with a ridge penalty towards the `prior` weights.

    A fixed upper bound on the Hessian ensures that no step increases the loss.
    """
    hessian_bound = features.T @ (
        features * sample_weight[:, None]
    ) / 4 + _RIDGE_PENALTY * np.eye(len(prior))
    inverse_hessian = np.linalg.inv(hessian_bound)
    weights = prior
    for _ in range(500):
        residuals = sample_weight * (sigmoid(features @ weights) - labels)
        weights = weights - inverse_hessian @ (
            features.T @ residuals + _RIDGE_PENALTY * (weights - prior)
        )
    return weights


def _log_odds(probabilities: np.ndarray) -> np.ndarray:
    return np.log(probabilities / (1 - probabilities))
