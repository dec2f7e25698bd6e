"""Tests for the toxicity classifier. The insults are made-up nonsense words."""

import random
import zlib

import pytest
from pyspark.sql import functions as F

from feewright.llm import toxicity
from feewright.llm.queries import toxicity_scores, training_labels
from tests.llm.support import create_df, make_edge_case_rows, generate_text
from tests.support.tables import read_table_rows

INSULTS = ["zorvex", "quaxil", "wyxott", "jinvoz"]


def is_toxic(doc_id):
    return doc_id % 8 == 0


def document(doc_id):
    insults = random.Random(doc_id).sample(INSULTS, 2) if is_toxic(doc_id) else []
    return doc_id, " ".join([generate_text(doc_id, 20 + doc_id % 90), *insults])


def create_labels_df(spark, rows):
    return create_df(spark, rows, "doc_id long, toxic long")


@pytest.fixture(scope="module")
def model(spark):
    """Train on three shards with a third of the toxic documents labeled positive and no negative labels."""
    docs_df = create_df(spark, [*map(document, range(1200)), *make_edge_case_rows()])
    return toxicity.train(
        docs_df.filter("doc_id % 24 = 0"),
        docs_df,
        1 / 8,
        toxicity.TrainingConfig(40, shard_rows=500),
    )


def test_classifies_unseen_documents_without_negative_labels(spark, model):
    scores = toxicity.score_toxicity(
        create_df(spark, map(document, range(2000, 2800))), model
    ).collect()
    assert sum(
        (score >= toxicity.THRESHOLD) == is_toxic(doc_id) for doc_id, score in scores
    ) >= 0.99 * len(scores)


def test_scores_edge_case_rows_and_detects_insults_at_end_of_long_text(spark, model):
    docs_df = create_df(
        spark, [*make_edge_case_rows(), (1, f"{'filler ' * 200_000}«ZORVEX», Quaxil!")]
    )
    scores = toxicity.score_toxicity(docs_df, model).collect()
    assert len(scores) == len(make_edge_case_rows()) + 1 and all(
        0 < score < 1 for _, score in scores
    )
    filtered_df = toxicity.drop_toxic(docs_df, model)
    assert filtered_df.columns == docs_df.columns
    assert (
        {-1, -2, None}
        <= {row.doc_id for row in filtered_df.collect()}
        <= {doc_id for doc_id, _ in make_edge_case_rows()}
    )


def test_training_handles_null_duplicate_and_unmatched_labels(spark):
    labels = [(n, int(is_toxic(n))) for n in range(200)] * 2 + [
        (0, 0),
        (1, None),
        (None, 1),
        (-9, 1),
    ]
    trained_model = toxicity.train_from_labels(
        create_df(spark, map(document, range(600))), create_labels_df(spark, labels)
    )
    assert set(
        sorted(trained_model.weights, key=trained_model.weights.get)[-4:]
    ) == set(INSULTS)


@pytest.mark.parametrize("copied", [88, 89])
def test_training_handles_heavily_duplicated_toxic_or_clean_document(spark, copied):
    source_ids = {n: copied if n >= 900 else n for n in range(1800)}
    docs_df = create_df(
        spark, [(n, document(source_id)[1]) for n, source_id in source_ids.items()]
    )
    labels_df = create_labels_df(
        spark,
        [
            (n, int(is_toxic(source_id)))
            for n, source_id in source_ids.items()
            if n % 3 == 0
        ],
    )
    scores = toxicity.score_toxicity(
        docs_df, toxicity.train_from_labels(docs_df, labels_df)
    ).collect()
    assert (
        sum(
            (score >= toxicity.THRESHOLD) != is_toxic(source_ids[n])
            for n, score in scores
        )
        <= 9
    )


@pytest.mark.parametrize("ending", ["", " copy{}"])
def test_exact_or_near_duplicate_long_texts_do_not_displace_insult_features(
    spark, ending
):
    long_texts = [f"{generate_text(f'long {n}', 5000)} {INSULTS[0]}" for n in range(2)]
    rows = [
        *map(document, range(1500)),
        *((n, long_texts[n % 2] + ending.format(n)) for n in range(1500, 1800)),
    ]
    labels_df = create_labels_df(
        spark, [(n, int(n >= 1500 or is_toxic(n))) for n in range(0, 1800, 3)]
    )
    trained_model = toxicity.train_from_labels(create_df(spark, rows), labels_df)
    assert all(trained_model.weights.get(insult, 0) > 1 for insult in INSULTS)
    scores = toxicity.score_toxicity(
        create_df(spark, map(document, range(2000, 2800))), trained_model
    ).collect()
    assert sum(
        (score >= toxicity.THRESHOLD) == is_toxic(doc_id) for doc_id, score in scores
    ) >= 0.99 * len(scores)
    assert toxicity.drop_toxic(create_df(spark, rows[-2:]), trained_model).count() == 0


def test_learns_weight_for_every_predictive_term_in_large_vocabulary(spark):
    insult_groups = [[f"z{group * 100 + n}" for n in range(100)] for group in range(50)]
    toxic_rows = [(n, " ".join([*insult_groups[n % 50], f"n{n}"])) for n in range(250)]
    docs_df = create_df(
        spark, [*toxic_rows, *((n, generate_text(n, 20)) for n in range(250, 2500))]
    )
    trained_model = toxicity.train(docs_df.filter("doc_id < 250"), docs_df, 0.1)
    assert (
        sum(
            trained_model.weights.get(insult, 0) > 0
            for group in insult_groups
            for insult in group
        )
        == 5000
    )


def test_training_counts_duplicate_texts_once(spark):
    docs_df = create_df(
        spark,
        [
            *((n, "harmless words") for n in range(50)),
            *((n, generate_text(n, 20)) for n in range(50, 500)),
        ],
    )
    assert toxicity.train(docs_df.filter("doc_id < 50"), docs_df, 0.1).weights == {}


@pytest.mark.parametrize(
    ("ids", "marks", "score"),
    [([], [(1, 1), (2, 0)], 0.5), ([1], [], 0), ([1], [(1, 0)], 0)],
)
def test_score_falls_back_to_prior_without_usable_training_data(
    spark, ids, marks, score
):
    trained_model = toxicity.train_from_labels(
        create_df(spark, map(document, ids)), create_labels_df(spark, marks)
    )
    scores_df = toxicity.score_toxicity(create_df(spark, [document(8)]), trained_model)
    assert scores_df.first().score == pytest.approx(score, abs=1e-5)


def test_query_has_high_auc_and_low_false_positive_rate_on_held_out_documents(
    spark, medium_data
):
    results_by_id = {
        row.doc_id: row for row in toxicity_scores(spark, medium_data).collect()
    }
    assert all(
        row.held_out == (zlib.crc32(str(doc_id).encode()) % 4 == 2)
        for doc_id, row in results_by_id.items()
    )
    assert all(row.predicted == (row.score >= 0.3) for row in results_by_id.values())
    training_ids = (
        training_labels(spark, medium_data).agg(F.collect_list("doc_id")).first()[0]
    )
    assert not any(results_by_id[doc_id].held_out for doc_id in training_ids)

    held_out = [
        label
        for label in read_table_rows(medium_data, "labels")
        if results_by_id[label["doc_id"]].held_out
    ]
    clean_scores, toxic_scores = (
        [
            results_by_id[row["doc_id"]].score
            for row in held_out
            if row["toxic"] == target
        ]
        for target in (0, 1)
    )
    assert sum(
        (pos > neg) + (pos == neg) / 2 for pos in toxic_scores for neg in clean_scores
    ) > 0.9 * len(toxic_scores) * len(clean_scores)
    assert sum(score >= 0.3 for score in clean_scores) <= 0.03 * len(clean_scores)
