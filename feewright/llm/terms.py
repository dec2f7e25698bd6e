"""Vectorized term extraction for text classification.

A text's terms are its words (case-folded alphanumeric sequences) and its recurring stems, which group inflected
forms together. Stems are marked with a trailing hyphen: `insul-`.
"""

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feewright.llm.batches import to_alnum_code_points, prepare_session, iter_slices

STEM_CHARS = 5
# A stem is recurring if it prefixes at least this fraction of a text's words, with a minimum of two.
RECURRING_FRACTION = 0.005


def document_frequencies(texts: DataFrame, count_column: str) -> DataFrame:
    """Return each `term` in the non-null `text` column, with the number of rows containing it as `count_column`."""

    def count_terms(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in (
            batch["text"][rows]
            for batch in batches
            for rows in iter_slices(batch["text"])
        ):
            terms, _, term_ids = extract_term_presence(chunk)
            doc_counts = np.bincount(term_ids, minlength=len(terms))
            yield pa.record_batch({"term": terms, "texts": doc_counts}).filter(
                doc_counts > 0
            )

    prepare_session(texts.sparkSession)
    return (
        texts.mapInArrow(count_terms, "term string, texts long")
        .groupBy("term")
        .agg(F.sum("texts").alias(count_column))
    )


def term_numbers(known: Sequence[str], texts: pa.Array) -> pa.ListArray:
    """Return the sorted indices of each text's terms in the `known` vocabulary."""
    terms, rows, term_ids = extract_term_presence(texts)
    indices = (
        pc.index_in(terms, pa.array(known, pa.string()))
        .fill_null(-1)
        .to_numpy()[term_ids]
    )
    rows, indices, _ = _count_distinct_pairs(rows[indices >= 0], indices[indices >= 0])
    return pa.ListArray.from_arrays(
        np.searchsorted(rows, np.arange(len(texts) + 1)), indices.astype(np.int32)
    )


def extract_term_presence(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return a vocabulary and the distinct (row index, term id) pairs in `texts` as two parallel arrays."""
    folded = (
        to_alnum_code_points(text.casefold()).tobytes().decode("utf-32-le").strip()
        for text in texts.to_pylist()
    )
    tokenized = pc.ascii_split_whitespace(
        pa.array([text or None for text in folded], pa.string())
    )
    rows = tokenized.value_parent_indices().to_numpy()
    encoded = tokenized.flatten().dictionary_encode()
    words = encoded.dictionary
    token_ids = encoded.indices.to_numpy()
    word_rows, word_ids, _ = _count_distinct_pairs(rows, token_ids)

    stems = pc.utf8_slice_codeunits(words, 0, STEM_CHARS).dictionary_encode()
    has_stem = (pc.utf8_length(words).to_numpy() > STEM_CHARS)[token_ids]
    stem_rows, stem_ids, counts = _count_distinct_pairs(
        rows[has_stem], stems.indices.to_numpy()[token_ids[has_stem]]
    )
    is_recurring = (
        counts >= np.maximum(2, RECURRING_FRACTION * np.bincount(rows))[stem_rows]
    )
    return (
        pa.concat_arrays(
            [words, pc.binary_join_element_wise(stems.dictionary, "", "-")]
        ),
        np.concatenate([word_rows, stem_rows[is_recurring]]),
        np.concatenate([word_ids, len(words) + stem_ids[is_recurring]]),
    )


def _count_distinct_pairs(
    rows: np.ndarray, term_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted distinct (row index, term id) pairs and their counts."""
    pairs, counts = np.unique(
        rows.astype(np.int64) << 32 | term_ids, return_counts=True
    )
    return pairs >> 32, pairs & 0xFFFFFFFF, counts
