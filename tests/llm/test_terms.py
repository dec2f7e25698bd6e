from collections import Counter

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from feewright.llm.terms import document_frequencies, term_numbers
from tests.llm.support import create_df, make_edge_case_rows, generate_text


def reference_terms(text):
    words = "".join(char if char.isalnum() else " " for char in text.casefold()).split()
    stem_counts = Counter(word[:5] for word in words if len(word) > 5)
    return {
        *words,
        *(
            f"{stem}-"
            for stem, count in stem_counts.items()
            if count >= max(2, len(words) / 200)
        ),
    }


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.lists(
            st.sampled_from(
                ["abcde", "Straß", "é", "İ", "7", "😀", "-", " ", "\n", "\0"]
            )
        ).map("".join)
    )
)
def test_maps_known_terms_to_vocabulary_indices(texts):
    vocabulary = sorted(
        {"unused", *(term for text in texts for term in reference_terms(text))}
    )[:0:-1]
    expected = [
        [i for i, term in enumerate(vocabulary) if term in reference_terms(text)]
        for text in texts
    ]
    assert (
        term_numbers(vocabulary, pa.array(texts, pa.string())).to_pylist() == expected
    )


def test_document_frequencies_count_each_term_once_per_row(spark):
    texts = [text or "" for _, text in make_edge_case_rows()] + [
        generate_text(n, 9 * n) for n in range(100)
    ]
    texts.append("walking walkin " * 90_000)
    frequencies_df = document_frequencies(create_df(spark, enumerate(texts)), "rows")
    assert dict(frequencies_df.collect()) == Counter(
        term for text in texts for term in reference_terms(text)
    )
    assert document_frequencies(create_df(spark, []), "rows").collect() == []
