import random
import re

import numpy as np
import pyarrow as pa
import pytest

from feewright.llm import decontamination
from feewright.llm.decontamination import (
    GramIndex,
    LeakRule,
    drop_contaminated,
    find_leaks,
    flag_contaminated,
)
from feewright.llm.queries import benchmark_contamination
from tests.llm.support import create_df, make_edge_case_rows, generate_text
from tests.support.compare import assert_rows_equal, get_query_plan
from tests.support.tables import read_table_rows

BENCHMARK_ITEMS = [(n, generate_text(f"item {n}", 40)) for n in range(4)]
EDGE_CASE_ITEMS = [
    BENCHMARK_ITEMS[0],
    (7, None),
    (8, ""),
    (9, "the of and"),
    (None, generate_text("unnumbered", 40)),
]


def create_benchmark_df(spark, items=(*BENCHMARK_ITEMS, *EDGE_CASE_ITEMS)):
    return create_df(spark, items, "item_id long, text string")


def min_substring_edit_distance(pattern, text):
    """Return the minimum edit distance between `pattern` and any substring of `text`, computing the full DP table."""
    text, columns = np.array(list(text), "U1"), np.arange(len(text) + 1)
    row = np.zeros(len(text) + 1, int)
    for char in pattern:
        row = np.concatenate(
            [[row[0] + 1], np.minimum(row[:-1] + (text != char), row[1:] + 1)]
        )
        row = np.minimum.accumulate(row - columns) + columns
    return row.min()


def reference_leaks(text, items, rule):
    def normalize(value):
        return " ".join(re.findall(r"[^\W_]+", value.casefold()))

    for item_id, item in ((item_id, normalize(item)) for item_id, item in items):
        width = min(len(item), rule.window)
        max_edits = min(rule.max_edits * width // rule.window, width // rule.q - 1)
        distances = [
            min_substring_edit_distance(
                item[start : start + width], f" {normalize(text)} "
            )
            for start in range(len(item) - width + 1)
        ]
        covered = {
            start + k
            for start, distance in enumerate(distances)
            if distance <= max_edits
            for k in range(width)
        }
        if covered and len(item) >= rule.min_chars:
            yield item_id, min(distances), len(covered) / len(item)


@pytest.mark.parametrize(
    "rule", [LeakRule(20, 3, 4, 8), LeakRule(24, 2, 6, 10), LeakRule(12, 0, 5, 5)]
)
@pytest.mark.parametrize("small_steps", [False, True])
def test_qgram_filter_matches_full_alignment(rule, small_steps, monkeypatch):
    if small_steps:
        for name, value in {
            "_SCAN_CHARS": 128,
            "_MAX_HITS": 20,
            "_ALIGNED_AT_ONCE": 50,
        }.items():
            monkeypatch.setattr(decontamination, name, value)
    rng = random.Random(rule.window)

    def generate_noise(size):
        return "".join(rng.choices("abcdAß -", k=size))

    def add_typos(text):
        return "".join(
            (
                rng.choice(["", generate_noise(1), char + generate_noise(1)])
                if rng.random() < 0.1
                else char
            )
            for char in text
        )

    items = [(n, generate_noise(rng.randint(4, 45))) for n in range(6)]
    texts = [
        generate_noise(rng.randint(0, 9))
        + add_typos(rng.choice(items)[1])
        + generate_noise(rng.randint(0, 2))
        for _ in range(50)
    ]
    texts += [
        half
        for _, item in items
        for half in (item[: len(item) // 2], item[len(item) // 2 :])
    ]
    expected = [list(reference_leaks(text, items, rule)) for text in texts]
    assert GramIndex(items, rule).leaks(pa.array(texts)) == expected
    assert 10 < sum(map(bool, expected)) < len(texts)


@pytest.mark.parametrize("block_chars", [decontamination.BLOCK_CHARS, 500])
def test_detects_leaks_despite_casing_typos_truncation_and_edge_case_rows(
    spark, block_chars
):
    (_, verbatim_item), (_, uppercase_item), (_, typo_item), (_, excerpt_item) = (
        BENCHMARK_ITEMS
    )
    contaminated_rows = [
        (0, f"{generate_text(0, 70_000)} {verbatim_item}"),
        (1, uppercase_item.upper().replace(" ", "!!\n")),
        (2, "".join("#q" if i % 25 == 0 else char for i, char in enumerate(typo_item))),
        (3, f"{generate_text(1, 30)} {excerpt_item[60:150]} {generate_text(2, 30)}"),
    ]
    rows = [
        *contaminated_rows,
        contaminated_rows[1],
        (4, EDGE_CASE_ITEMS[-1][1]),
        (5, verbatim_item[:50]),
        *make_edge_case_rows(),
    ]
    docs = create_df(spark, rows)
    items = create_benchmark_df(spark)
    flags = flag_contaminated(docs, items, block_chars=block_chars).drop("coverage")
    assert_rows_equal(
        flags, [(n, n in range(5), [n] if n in range(4) else []) for n, _ in rows]
    )
    clean_docs = drop_contaminated(docs, items, block_chars=block_chars)
    assert clean_docs.columns == docs.columns
    assert_rows_equal(clean_docs.select("doc_id", "text"), rows[6:])


def test_multi_block_benchmark_is_not_collected_or_broadcast(spark, monkeypatch):
    items = [(n, generate_text(f"item {n}", 20)) for n in range(10)]
    docs = create_df(spark, items).coalesce(1)
    collected_values = []

    def spy_on(method):
        def wrapper(df):
            rows = list(method(df))
            collected_values.extend(value for row in rows for value in row)
            return rows

        return wrapper

    with monkeypatch.context() as patch:
        for name in ("collect", "toLocalIterator"):
            patch.setattr(type(docs), name, spy_on(getattr(type(docs), name)))
        patch.setattr(
            spark.sparkContext,
            "broadcast",
            lambda value: pytest.fail("a block was broadcast"),
        )
        leaks = find_leaks(docs, create_benchmark_df(spark, items), block_chars=100)
    assert not {text for _, text in items} & set(collected_values)
    assert_rows_equal(leaks, [(n, n, 0, 1.0) for n, _ in items])


def test_empty_tables_have_no_leaks_and_filtering_does_not_shuffle(spark, capsys):
    docs = create_df(spark, BENCHMARK_ITEMS)
    assert find_leaks(docs, create_benchmark_df(spark, [])).collect() == []
    assert drop_contaminated(docs, create_benchmark_df(spark, [])).count() == len(
        BENCHMARK_ITEMS
    )
    assert (
        flag_contaminated(create_df(spark, []), create_benchmark_df(spark)).collect()
        == []
    )
    assert "Exchange" not in get_query_plan(
        drop_contaminated(docs, create_benchmark_df(spark)), capsys
    )


def test_rejects_rule_without_qgram_lemma_bound():
    with pytest.raises(ValueError, match="lemma"):
        LeakRule(window=64, max_edits=5, q=11)


def test_query_flags_exactly_the_documents_containing_a_benchmark_item(
    spark, medium_data
):
    items = [
        row["text"].casefold() for row in read_table_rows(medium_data, "benchmark")
    ]
    docs = read_table_rows(medium_data, "documents")
    expected = [
        (row["doc_id"], any(item in row["text"].casefold() for item in items))
        for row in docs
    ]
    assert_rows_equal(
        benchmark_contamination(spark, medium_data).select("doc_id", "contaminated"),
        expected,
    )
