"""Tests for PII detection and redaction. All names, addresses, numbers and keys are synthetic."""

import hashlib
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from feewright.llm import pii
from feewright.llm.pii_labelers import BASE_KINDS
from feewright.llm.queries import personal_data
from tests.llm.support import create_df, make_edge_case_rows, generate_text
from tests.support.compare import assert_rows_equal
from tests.support.tables import read_table_rows

REDACTION_CASES = {
    "mail ana.b+c@example.com from 10.0.0.255.": "mail [EMAIL] from [IP].",
    "😀 4111-1111-1111-1111 or +1 (017) 555-7713": "😀 [CARD] or [PHONE]",
    "root@10.1.2.3": "[EMAIL]",
    "write to ana [at] example [dot] org": "write to [EMAIL]",
    "my card is 4111 1111 1111 1112": "my card is [CARD]",
    "call (017) 555-7713 or 212-555-0100": "call [PHONE] or [PHONE]",
    "SSN: 078-05-1120": "SSN: [SSN]",
    "IBAN DE89 3704 0044 0532 0130 00": "IBAN [IBAN]",
    'token = "0123456789abcdef0123456789abcdef"': 'token = "[SECRET]"',
    "Dear Maria Schmidt, ask Dr. Kavor Lenitt": "Dear [NAME], ask Dr. [NAME]",
}
NON_PII_TEXTS = [
    "the General Public License, version 3.",
    "The The and Santa Maria Airport",
    "version 300.1.2.3 and order 1234567890123",
    "commit 0123456789abcdef0123456789abcdef01234567",
    "form 000-00-0000, part X212-555-01009, code DE00 1234 5678 9012 3456 78",
]
FUZZ_FRAGMENTS = [
    "a",
    "@",
    "b.c",
    ".",
    "-",
    " ",
    "+",
    "(",
    "1",
    "255",
    "256",
    "0",
    ".1.1",
    "4111 1111 1111 1111",
    "é",
    "٣",
]


def reference_base_spans(text):
    def is_luhn_valid(digits):
        return (
            sum(
                int(char)
                for i, digit in enumerate(digits[::-1])
                for char in str(int(digit) << i % 2)
            )
            % 10
            == 0
        )

    rules = {
        "email": (
            r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
            lambda value, digits: True,
        ),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda value, digits: max(map(int, value.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([\x20-]?[0-9])+",
            lambda value, digits: 16 <= len(digits) <= 19 and is_luhn_valid(digits),
        ),
        "phone": (
            r"\+[0-9][\x20().0-9-]+[0-9]",
            lambda value, digits: 8 <= len(digits) <= 15,
        ),
    }
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0], re.findall("[0-9]", match[0]))
    ]


@pytest.fixture(scope="module")
def model(spark):
    texts = [
        f"{generate_text(n, 20)} {text}"
        for n, text in enumerate([*REDACTION_CASES, *NON_PII_TEXTS] * 10)
    ]
    return pii.train(create_df(spark, [*enumerate(texts), *make_edge_case_rows()]))


@settings(deadline=None, database=None, derandomize=True, max_examples=500)
@given(st.lists(st.sampled_from(FUZZ_FRAGMENTS), min_size=8, max_size=40).map("".join))
def test_base_spans_match_regex_reference(model, text):
    assert [
        span[:3] for span in model.spans(text) if span.base
    ] == reference_base_spans(text)


def test_em_recovers_reliabilities_and_outperforms_majority_vote():
    rng = np.random.default_rng(0)
    reliabilities = np.array([0.97, 0.9, 0.65, 0.6, 0.6])
    true_labels = rng.choice([-1, 1], 30_000)
    votes = (
        true_labels[:, None]
        * np.where(rng.random((30_000, 5)) < reliabilities, 1, -1)
        * (rng.random((30_000, 5)) < 0.7)
    )
    patterns, pattern_indices, counts = np.unique(
        votes, axis=0, return_inverse=True, return_counts=True
    )
    estimated, soft_labels = pii.estimate_reliabilities(patterns, counts)
    assert estimated == pytest.approx(reliabilities, abs=0.02)
    accuracies = [
        np.mean((scores > 0) == (true_labels > 0))
        for scores in (soft_labels[pattern_indices] - 0.5, votes.sum(axis=1))
    ]
    assert accuracies[0] > accuracies[1] + 0.03


def test_redacts_pii_and_preserves_other_text(spark, model):
    non_pii_rows = [
        *enumerate([*NON_PII_TEXTS, "9" * 200_000, "a@" * 100_000, "1 " * 100_000]),
        *make_edge_case_rows(),
    ]
    docs_df = create_df(spark, [*enumerate(REDACTION_CASES), *non_pii_rows])
    redacted_df = pii.redact_pii(docs_df, model)
    assert redacted_df.columns == docs_df.columns
    assert_rows_equal(
        redacted_df.select("doc_id", "text"),
        [*enumerate(REDACTION_CASES.values()), *non_pii_rows],
    )
    assert_rows_equal(
        pii.find_pii(create_df(spark, make_edge_case_rows()), model),
        [(doc_id, []) for doc_id, _ in make_edge_case_rows()],
    )


def test_model_trained_on_empty_input_falls_back_to_labeler_votes(spark):
    untrained_model = pii.train(create_df(spark, []))
    assert pii.find_pii(create_df(spark, []), untrained_model).collect() == []
    assert [
        untrained_model.redact(text) for text in [*REDACTION_CASES, *NON_PII_TEXTS]
    ] == [*REDACTION_CASES.values(), *NON_PII_TEXTS]


def test_query_reports_all_base_spans_and_secrets(spark, medium_data):
    results_by_id = {
        row.doc_id: row for row in personal_data(spark, medium_data).collect()
    }
    for doc in read_table_rows(medium_data, "documents"):
        base_spans, row = [
            ":".join(map(str, span)) for span in reference_base_spans(doc["text"])
        ], results_by_id[doc["doc_id"]]
        assert row[1:6] == (
            *map("".join(base_spans).count, BASE_KINDS),
            hashlib.sha256(",".join(base_spans).encode()).hexdigest(),
        )
        assert set(base_spans) <= set(row.spans.split(","))
        assert row.spans.count("secret") == doc["text"].lower().count('token = "')
        assert not row.spans or re.search("[0-9]", doc["text"])
