import random
import re
from collections import Counter

import pytest

from feewright.llm.quality import QualityRule, filter_by_quality, quality_report
from feewright.llm.queries import quality_verdicts
from tests.llm.support import create_df, make_edge_case_rows, generate_text
from tests.support.compare import assert_rows_equal, get_query_plan
from tests.support.tables import read_table_rows

BASE_COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def reference_counts(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.encode().split(b"\n") if line.split()]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        start + k
        for start, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for k in range(3)
    }
    n_symbols = sum(map(text.count, "#*$%&|<>"))
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_counts_match_reference_on_edge_case_rows(spark):
    rng = random.Random(2)
    fragments = [
        "a",
        "a",
        "b",
        "1",
        "a\x01",
        "#",
        "😀",
        " ",
        " ",
        " ",
        " ",
        "\n",
        "\r\n",
        "\t",
    ]
    rows = [
        *make_edge_case_rows(),
        *((n, "".join(rng.choices(fragments, k=n))) for n in range(150)),
    ]
    report_df = quality_report(create_df(spark, rows)).select("doc_id", *BASE_COUNTS)
    assert_rows_equal(
        report_df, [(doc_id, *reference_counts(text)) for doc_id, text in rows]
    )


def test_each_rule_flags_only_its_target_defect(spark):
    lines = [generate_text(n, 12) for n in range(10)]
    clean_text = "\n".join(lines)
    cases = {
        "length": generate_text(0, 49),
        "repeated_words": f"{clean_text} {clean_text.replace('\n', ' ')}",
        "word_length": clean_text + " " + "y" * 1000,
        "symbols": clean_text + " " + "#" * 13,
        "stop_words": re.sub(r"\b(the|of|and|to|in)\b", "", clean_text),
        "capitals": re.sub(r"\w{4,}", lambda match: match[0].upper(), clean_text),
        "repeated_lines": "\nmore\n".join(lines),
        "bullet_lines": "\n".join(f"• {line}" for line in lines),
        "ellipsis_lines": "… \r\n".join(lines),
    }
    docs_df = create_df(
        spark, enumerate([*cases.values(), None, clean_text, generate_text(0, 50)])
    )
    expected = [*([rule_name] for rule_name in cases), ["length"], [], []]
    assert_rows_equal(
        quality_report(docs_df).select("doc_id", "failed_rules"), enumerate(expected)
    )
    assert filter_by_quality(docs_df).columns == docs_df.columns
    assert_rows_equal(
        filter_by_quality(docs_df).select("text"),
        [(clean_text,), (generate_text(0, 50),)],
    )


def test_supports_custom_rules(spark):
    docs_df = create_df(spark, [(1, "a b"), (2, "a b c")])
    assert_rows_equal(
        filter_by_quality(docs_df, [QualityRule("brief", "n_words", high=2)]).select(
            "doc_id"
        ),
        [(1,)],
    )
    assert (
        filter_by_quality(docs_df, []).count() == 2
        and quality_report(create_df(spark, [])).collect() == []
    )
    with pytest.raises(ValueError, match="n_verbs"):
        quality_report(docs_df, [QualityRule("verbs", "n_verbs", "n_words", low=0.1)])


def test_query_is_projection_only_and_matches_labels(spark, medium_data, capsys):
    verdicts_df = quality_verdicts(spark, medium_data)
    assert not re.search(
        "Exchange|Generate|Python|Arrow|Pandas", get_query_plan(verdicts_df, capsys)
    )
    results_by_id = {row.doc_id: row for row in verdicts_df.collect()}
    for doc in read_table_rows(medium_data, "documents"):
        counts, row = reference_counts(doc["text"]), results_by_id[doc["doc_id"]]
        assert row[1:7] == (*counts, counts[0] < 50 or 100 * counts[4] > 50 * counts[0])
        assert not (row.base_failed and row.kept)
    labeled_rows = [
        (results_by_id[label["doc_id"]], label["quality"])
        for label in read_table_rows(medium_data, "labels")
    ]
    label_matches = [
        row.kept == bool(quality)
        for row, quality in labeled_rows
        if not row.base_failed
    ]
    assert sum(label_matches) > 0.98 * len(label_matches)
