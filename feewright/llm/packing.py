"""Sequence packing as vector bin packing, by the dot-product heuristic (Panigrahy, Talwar, Uyeda and Wieder, 2011).

Each training sequence has three limits: tokens, segments and loss tokens. An example is split only if it exceeds a
limit on its own. Sequences are filled one at a time. Among the pieces that fit, each step picks the one whose demand
has the largest dot product with the remaining capacity, with each dimension weighted by its scarcity.

Each task tokenizes and packs its own partition using a bounded pool of pieces, so no shuffle is needed.
"""

from collections.abc import Iterable, Iterator
from itertools import batched, islice
from pathlib import Path
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from feewright.llm.batches import prepare_session, iter_slices, to_utf8_bytes
from feewright.llm.columns import sanitize_text
from feewright.llm.tokenizing import TOKEN_ID_DTYPE, Encoder, encoder_for

POOL_SIZE = 4096

_PIECE_SCHEMA = "start long, length long, loss_tokens long, doc_tokens long, token_ids binary, sequence_id long, offset long"
_SEQUENCE_BITS = 33


class SequenceLimits(NamedTuple):
    """Capacity limits for one packed sequence."""

    tokens: int = 1024
    segments: int = 64
    loss_tokens: int = 1024


class _Piece(NamedTuple):
    example_id: Any
    start: int
    length: int
    loss_tokens: int
    doc_tokens: int
    token_ids: bytes


def pack_examples(
    examples: DataFrame,
    tokenizer_path: str | Path,
    limits: SequenceLimits = SequenceLimits(),
    eos_id: int = 0,
    id_column: str = "doc_id",
    text_column: str = "text",
    prompt_column: str | None = None,
    pool_size: int = POOL_SIZE,
) -> DataFrame:
    """Tokenize each example as prompt + text + `eos_id`, pack it into sequences and return one row per piece.

    The columns are the example's id; the piece's `start` and `length` within the example's `doc_tokens` tokens; its
    `token_ids` (32-bit little-endian), of which the last `loss_tokens` count towards the loss (prompt tokens do not);
    and its `offset` in sequence `sequence_id`. Offsets are contiguous from 0. Sequence ids are not contiguous.

    Every token belongs to exactly one piece. A null or empty text is encoded as just `eos_id`. Duplicate rows and rows
    with a null id are all packed. Packing is deterministic across task retries.
    """
    if min(*limits, pool_size) < 1:
        raise ValueError("limits and pool size must be positive")
    spark = examples.sparkSession
    prepare_session(spark)
    tokenizer_broadcast = spark.sparkContext.broadcast(
        Path(tokenizer_path).read_text(encoding="utf-8")
    )
    schema = StructType(
        [*examples.select(id_column).schema, *StructType.fromDDL(_PIECE_SCHEMA)]
    ).toNullable()
    arrow_schema = to_arrow_schema(schema)

    def pack_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = _pieces(
            batches, encoder_for(tokenizer_broadcast.value), limits, eos_id
        )
        first_sequence_id = TaskContext.get().partitionId() << _SEQUENCE_BITS
        for rows in batched(
            _assign_positions(
                _pack_sequences(pieces, limits, pool_size), first_sequence_id
            ),
            1024,
        ):
            yield pa.record_batch(list(map(list, zip(*rows))), schema=arrow_schema)

    prompt = sanitize_text(prompt_column) if prompt_column else F.lit("")
    input_df = examples.select(id_column, prompt, sanitize_text(text_column)).toDF(
        "id", "prompt", "text"
    )
    return input_df.sortWithinPartitions(input_df.columns).mapInArrow(
        pack_partition, schema
    )


def pack_bins(demands: np.ndarray, capacity: Iterable[int]) -> list[list[int]]:
    """Group the row indices of `demands` into bins whose total demand is within `capacity` in every dimension."""
    capacity = np.array(capacity)
    # Items with equal demand are interchangeable, so only the distinct demand vectors are scored.
    unique_demands, demand_indices = np.unique(demands, axis=0, return_inverse=True)
    pending = [[] for _ in unique_demands]
    for item, demand_index in enumerate(demand_indices.tolist()):
        pending[demand_index].append(item)
    scarcity = demands.sum(axis=0) / capacity
    weighted_demands = unique_demands * (scarcity / scarcity.max() / capacity**2)
    demands_by_dim = unique_demands.T.copy()
    available = np.ones(len(unique_demands), bool)
    bins = []
    while available.any():
        remaining_capacity = capacity.copy()
        bin_items = []
        while (
            fits := available
            & (demands_by_dim <= remaining_capacity[:, None]).all(axis=0)
        ).any():
            best_index = np.where(
                fits, weighted_demands @ remaining_capacity, -1
            ).argmax()
            bin_items.append(pending[best_index].pop())
            available[best_index] = bool(pending[best_index])
            remaining_capacity -= unique_demands[best_index]
        if not bin_items:
            raise ValueError("an item exceeds the capacity by itself")
        bins.append(bin_items)
    return bins


def _pieces(
    batches: Iterable[pa.RecordBatch],
    encoder: Encoder,
    limits: SequenceLimits,
    eos_id: int,
) -> Iterator[_Piece]:
    eos_bytes = np.array([eos_id], TOKEN_ID_DTYPE).tobytes()
    for rows in (
        batch[row_slice]
        for batch in batches
        for row_slice in iter_slices(batch["text"])
    ):
        prompts = encoder.encode(to_utf8_bytes(rows["prompt"]))
        texts = encoder.encode(to_utf8_bytes(rows["text"]))
        for example_id, prompt, text in zip(rows["id"].to_pylist(), prompts, texts):
            token_ids = prompt + text + eos_bytes
            start = 0
            num_tokens = len(token_ids) // TOKEN_ID_DTYPE.itemsize
            while start < num_tokens:
                loss_start = max(start, len(prompt) // TOKEN_ID_DTYPE.itemsize)
                stop = min(
                    num_tokens, start + limits.tokens, loss_start + limits.loss_tokens
                )
                piece_token_ids = token_ids[
                    start * TOKEN_ID_DTYPE.itemsize : stop * TOKEN_ID_DTYPE.itemsize
                ]
                yield _Piece(
                    example_id,
                    start,
                    stop - start,
                    max(stop - loss_start, 0),
                    num_tokens,
                    piece_token_ids,
                )
                start = stop


def _pack_sequences(
    pieces: Iterator[_Piece], limits: SequenceLimits, pool_size: int
) -> Iterator[list[_Piece]]:
    """Pack pieces one pool at a time. Each pool's last sequence may be underfilled, so it carries over to the next."""
    carryover: list[_Piece] = []
    while new_pieces := list(islice(pieces, pool_size)):
        pool = carryover + new_pieces
        bins = pack_bins(
            np.array([(piece.length, 1, piece.loss_tokens) for piece in pool]), limits
        )
        *completed, carryover = (
            [pool[item] for item in bin_items] for bin_items in bins
        )
        yield from completed
    yield carryover


def _assign_positions(
    sequences: Iterable[list[_Piece]], first_sequence_id: int
) -> Iterator[tuple]:
    for sequence_id, sequence in enumerate(sequences, first_sequence_id):
        offset = 0
        for piece in sequence:
            yield *piece, sequence_id, offset
            offset += piece.length
