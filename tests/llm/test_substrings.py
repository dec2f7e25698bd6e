import random
from collections import Counter

import duckdb
import pytest

from feewright.llm.queries import REPEATS_REMOVED_SQL, repeats_removed
from feewright.llm.substrings import HOT_SEED_THRESHOLD, remove_duplicate_substrings
from feewright.session import session_settings
from feewright.sources.tables import table_path
from tests.llm.support import create_df, make_edge_case_rows, generate_text
from tests.support.compare import assert_rows_equal


def assert_matches_brute_force(result_df, rows, min_words):
    tokenized_docs = [(doc_id, (text or "").encode().split()) for doc_id, text in rows]
    ngrams_by_doc = [
        [b" ".join(words[i : i + min_words]) for i in range(len(words) - min_words + 1)]
        for _, words in tokenized_docs
    ]
    ngram_counts = Counter(ngram for ngrams in ngrams_by_doc for ngram in ngrams)
    expected = Counter()
    for (doc_id, words), ngrams in zip(tokenized_docs, ngrams_by_doc):
        removed_positions = {
            i + k
            for i, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for k in range(min_words)
        }
        expected[
            doc_id,
            len(words),
            len(removed_positions),
            *(word for i, word in enumerate(words) if i not in removed_positions),
        ] += 1
    actual = (
        (row.doc_id, row.n_words, row.n_removed, *row.text.encode().split())
        for row in result_df.collect()
    )
    assert Counter(actual) == expected


@pytest.mark.parametrize(
    ("seed_words", "crowd"),
    [(3, HOT_SEED_THRESHOLD), (3, 40), (2, 3), (1, 10_000), (8, HOT_SEED_THRESHOLD)],
)
def test_removes_duplicates_in_small_vocabulary_for_any_seed_length(
    spark, seed_words, crowd
):
    rng = random.Random(seed_words)
    rows = [
        (n, " ".join(rng.choices("abc", k=rng.randrange(60)))) for n in range(120)
    ] + [(120, "d " * 9)]
    with session_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "37"}
    ):
        assert_matches_brute_force(
            remove_duplicate_substrings(create_df(spark, rows), 8, seed_words, crowd),
            rows,
            8,
        )


def test_handles_hot_seeds_and_edge_case_rows(spark):
    passages = {
        0: generate_text("common", 80),
        1: generate_text("one short", 34),
        2: generate_text("just enough", 35),
    }
    rows = [
        (
            n,
            f"{generate_text(n, n)} <{n} {passages[n % 3]} {n}> {generate_text(-n - 1000, 20)}",
        )
        for n in range(90)
    ] + make_edge_case_rows()
    assert_matches_brute_force(
        remove_duplicate_substrings(create_df(spark, rows), crowd=20), rows, 35
    )
    assert remove_duplicate_substrings(create_df(spark, [])).collect() == []


def test_removes_maximal_spans_and_preserves_remaining_whitespace(spark):
    rows = [(1, "Title\n\nx  a b c d e\ty\nz"), (2, "a b\nc d q b c d e")]
    assert_rows_equal(
        remove_duplicate_substrings(create_df(spark, rows), min_words=4, seed_words=2),
        [(1, "Title\n\nx  y\nz", 9, 5, [(2, 7)]), (2, "q ", 9, 8, [(0, 4), (5, 9)])],
    )


def test_query_matches_reference_sql(spark, small_data):
    with duckdb.connect() as conn:
        conn.read_parquet(table_path(small_data, "documents")).create_view("documents")
        assert_rows_equal(
            repeats_removed(spark, small_data), conn.sql(REPEATS_REMOVED_SQL).fetchall()
        )
