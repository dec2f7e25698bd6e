import zlib
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from feewright.llm.packing import SequenceLimits, pack_bins, pack_examples
from feewright.llm.queries import packed_document_pieces, resolve_tokenizer_path
from feewright.llm.tokenizing import TOKEN_ID_DTYPE, Encoder
from tests.llm.support import create_df, make_edge_case_rows, generate_text
from tests.support.compare import get_query_plan
from tests.support.tables import read_table_rows

EDGE_CASE_FRAGMENTS = [
    " ",
    " ",
    "\n",
    "\t",
    "\u00a0",
    "\u2003",
    "\x85",
    "\x1c",
    "a",
    "é",
    "'s",
    "1",
    "<|endoftext|>",
    "<",
    "😀",
]


@pytest.fixture(scope="module")
def ids_of():
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path())
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def encoder():
    return Encoder(Path(resolve_tokenizer_path()).read_text("utf-8"))


def group_and_validate_sequences(pieces, limits=SequenceLimits()):
    """Group pieces by sequence ID, asserting that each sequence is contiguous and within all limits."""
    sequences = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == sum(
            previous.length for previous in sequences[piece.sequence_id]
        )
        sequences[piece.sequence_id].append(piece)
    for sequence in sequences.values():
        assert (
            np.sum([(piece.length, 1, piece.loss_tokens) for piece in sequence], axis=0)
            <= limits
        ).all()
    return sequences


@settings(deadline=None, database=None, derandomize=True, max_examples=300)
@given(
    st.lists(
        st.text()
        | st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=30).map("".join),
        max_size=5,
    )
)
def test_per_word_encoding_matches_full_text_encoding(encoder, ids_of, texts):
    encoded = encoder.encode([text.encode() for text in texts])
    assert [np.frombuffer(ids, TOKEN_ID_DTYPE).tolist() for ids in encoded] == list(
        map(ids_of, texts)
    )


def test_normalizing_tokenizer_encodes_full_text():
    path = Path(resolve_tokenizer_path()).with_name("word_bpe_49k.json")
    text = "Two  WORDS\nand more"
    (ids,) = Encoder(path.read_text("utf-8")).encode([text.encode()])
    assert (
        np.frombuffer(ids, TOKEN_ID_DTYPE).tolist()
        == Tokenizer.from_file(str(path)).encode(text, add_special_tokens=False).ids
    )


def test_dot_product_heuristic_pairs_complementary_demands():
    demands = np.array([(7, 1, 1)] * 20 + [(3, 1, 3)] * 20)
    assert [
        sorted(demands[indices, 0]) for indices in pack_bins(demands, (10, 4, 4))
    ] == [[3, 7]] * 20
    with pytest.raises(ValueError, match="exceeds the capacity"):
        pack_bins(demands, (6, 4, 4))


def test_packs_each_token_exactly_once_for_edge_case_rows(spark, ids_of):
    pieces = pack_examples(
        create_df(spark, make_edge_case_rows()).repartition(3),
        resolve_tokenizer_path(),
        pool_size=50,
    ).collect()
    group_and_validate_sequences(pieces)
    tokenized_docs = [
        (doc_id, np.array([*ids_of(text), 0], TOKEN_ID_DTYPE))
        for doc_id, text in make_edge_case_rows()
    ]
    expected = [
        (n, start, len(ids), ids[start : start + 1024].tobytes())
        for n, ids in tokenized_docs
        for start in range(0, len(ids), 1024)
    ]
    assert Counter(
        (piece.doc_id, piece.start, piece.doc_tokens, piece.token_ids)
        for piece in pieces
    ) == Counter(expected)
    assert pack_examples(create_df(spark, []), resolve_tokenizer_path()).collect() == []


@pytest.mark.parametrize(
    "limits",
    [
        SequenceLimits(256, 64, 256),
        SequenceLimits(256, 2, 256),
        SequenceLimits(256, 64, 40),
    ],
)
def test_instruction_packing_saturates_tightest_limit(spark, ids_of, limits):
    rows = [
        (n, generate_text(-n, n % 37) if n % 5 else None, generate_text(n, n % 23))
        for n in range(400)
    ]
    examples_df = create_df(
        spark, rows, "doc_id long, question string, text string"
    ).coalesce(1)
    pieces = pack_examples(
        examples_df, resolve_tokenizer_path(), limits, 50256, prompt_column="question"
    ).collect()
    token_ids = defaultdict(list)
    loss_masks = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece.start):
        token_ids[piece.doc_id] += np.frombuffer(
            piece.token_ids, TOKEN_ID_DTYPE
        ).tolist()
        loss_masks[piece.doc_id] += [False] * (piece.length - piece.loss_tokens) + [
            True
        ] * piece.loss_tokens
    for n, question, text in rows:
        assert token_ids[n] == [*ids_of(question), *ids_of(text), 50256]
        assert loss_masks[n] == [False] * len(ids_of(question)) + [True] * (
            len(ids_of(text)) + 1
        )
    min_sequences = max(
        np.sum([(piece.length, 1, piece.loss_tokens) for piece in pieces], axis=0)
        / limits
    )
    assert len(group_and_validate_sequences(pieces, limits)) <= 1.06 * min_sequences + 1


def test_packing_is_independent_of_row_order_within_partition(spark):
    rows = [(n, generate_text(n, 7 * n % 300)) for n in range(80)]
    forward_df, reversed_df = (
        pack_examples(
            create_df(spark, rows[::step]).coalesce(1), resolve_tokenizer_path()
        )
        for step in (1, -1)
    )
    assert forward_df.collect() == reversed_df.collect()


def test_query_has_low_padding_and_no_shuffle(spark, medium_data, ids_of, capsys):
    packed_df = packed_document_pieces(spark, medium_data)
    assert "Exchange" not in get_query_plan(packed_df, capsys)
    pieces = packed_df.collect()
    token_ids = {
        doc["doc_id"]: np.array([*ids_of(doc["text"]), 0], TOKEN_ID_DTYPE)
        for doc in read_table_rows(medium_data, "documents")
    }
    assert all(
        zlib.crc32(token_ids[piece.doc_id][piece.start :][: piece.length])
        == piece.ids_crc32
        for piece in pieces
    )
    total_tokens = sum(piece.length for piece in pieces)
    assert (
        total_tokens
        == sum(map(len, token_ids.values()))
        > 0.99 * 1024 * len(group_and_validate_sequences(pieces))
    )
