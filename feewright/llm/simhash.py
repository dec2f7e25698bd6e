"""Near-duplicate detection with SimHash (Charikar, 2002), using an inverted index of fingerprint bytes.

Fingerprints within Hamming distance d match in at least 8 - d of their 8 byte positions. The index has one posting
list per (position, byte). Pairs that co-occur in at least 8 - d lists become candidates and are then verified by
Hamming distance.

A global index would have only 2,048 posting lists, so it is sharded. When the bits are split into d + 2 blocks, a
near-duplicate pair matches on at least two, so each shard holds the fingerprints that match on one pair of blocks.
Oversized shards are split again on their remaining bits. This loses no matches and caps posting lists at SHARD_SIZE.
"""

import functools
from collections.abc import Iterable, Iterator
from itertools import batched, combinations, islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_digest

from feewright.llm.batches import (
    concat_ranges,
    make_text_udf,
    to_utf8_bytes,
    rebatch_by_group,
)
from feewright.llm.columns import null_safe_join
from feewright.operators.components import connected_components
from feewright.session import ship_package
from feewright.storage.workspace import prepare_skew_join_lookup, materialize_to_parquet

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
SHARD_SIZE = 256

_SEED = 42
_BITS, _BYTES = 64, 8
_SHARD_KEYS = ["mask", "masked"]


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each row's id, `fingerprint` (64-bit long) and `component_id`, the smallest id in its connected component.

    Null texts and texts with no words have fingerprint zero, so they form one group. Duplicate rows are preserved.
    Null ids sort last, so `component_id` is null only if every id in the group is null.
    """
    groups = _assign_groups(docs, shingle_words, max_distance, id_column, text_column)
    return groups.select(
        F.col("row.id").alias(id_column),
        "fingerprint",
        F.col("first.id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep only the row with the smallest id in each near-duplicate group, breaking ties arbitrarily."""
    groups = _assign_groups(docs, shingle_words, max_distance, id_column, text_column)
    is_first = (F.col("row") == F.col("first")).alias("is_first")
    duplicates = (
        groups.filter("size > 1").groupBy("row.id", "row.text_hash", is_first).count()
    )
    duplicates = prepare_skew_join_lookup(
        duplicates.filter("NOT is_first OR count > 1")
    )
    keyed_docs = docs.select(
        F.struct("*").alias("row"),
        F.col(id_column).alias("key"),
        F.xxhash64(text_column).alias("hash"),
    )
    join_keys = {"id": keyed_docs["key"], "text_hash": keyed_docs["hash"]}
    deduplicated = null_safe_join(keyed_docs, duplicates, join_keys, "anti")
    # A group's first row shares its join key with its exact duplicates, so the anti join drops them all. Restore one.
    if not (keys_to_restore := duplicates.filter("is_first")).isEmpty():
        deduplicated = deduplicated.union(
            null_safe_join(
                keyed_docs, keys_to_restore, join_keys, "semi"
            ).dropDuplicates(["key", "hash"])
        )
    return deduplicated.select("row.*")


def compute_fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Return the SimHash as a signed integer: the bits set in more than half of the shingles' XXH64 hashes.

    ASCII letters are lowercased, and every occurrence of a shingle counts. A text shorter than `shingle_words` is
    treated as a single shingle.
    """
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(
            *(
                islice(words, offset, None)
                for offset in range(min(shingle_words, len(words)))
            )
        ),
    )
    votes = np.zeros(_BITS, np.int64)
    for digests in batched(
        map(xxh64_digest, shingles, repeat(_SEED)), np.iinfo(np.int16).max
    ):
        bits = np.unpackbits(np.frombuffer(b"".join(digests), np.uint8)).reshape(
            -1, _BITS
        )
        set_counts = bits.sum(axis=0, dtype=np.int16)
        votes += set_counts - (len(digests) - set_counts)
    return int.from_bytes(np.packbits(votes > 0).tobytes(), signed=True)


def build_fingerprint_edges(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    shard_size: int = SHARD_SIZE,
) -> DataFrame:
    """Return sparse `fingerprint` edges (a, b) with the same connected components as all pairs within `max_distance`."""
    if not 0 <= max_distance < _BYTES:
        raise ValueError(
            f"close fingerprints must share a byte, so the distance is 0 to {_BYTES - 1}"
        )
    # This lower bound guarantees that an oversized shard varies in enough bits to be split again.
    shard_size = max(shard_size, 2 ** (max_distance + 1))
    pending = fingerprints.select("fingerprint", F.lit(0).cast("long").alias("mask"))
    masks = [0]
    final_shards = []
    while masks:
        members = _assign_shards(pending, masks, max_distance)
        oversized = prepare_skew_join_lookup(
            members.groupBy(_SHARD_KEYS).count().filter(F.col("count") > shard_size)
        )
        final_shards.append(members.join(oversized, _SHARD_KEYS, "anti"))
        pending = members.join(oversized, _SHARD_KEYS, "semi")
        masks = oversized.agg(F.collect_set("mask")).first()[0]

    def build_edges(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, shard_ids in rebatch_by_group(batches, _SHARD_KEYS):
            hashes = batch["fingerprint"].to_numpy()
            a, b = _find_candidate_pairs(
                hashes, batch["mask"].to_numpy(), shard_ids, _BYTES - max_distance
            )
            is_match = (
                np.bitwise_count((hashes[a] ^ hashes[b]).view(np.uint64))
                <= max_distance
            )
            roots = hashes[_label_components(len(hashes), a[is_match], b[is_match])]
            yield pa.record_batch(
                {"a": hashes[roots != hashes], "b": roots[roots != hashes]}
            )

    ship_package(fingerprints.sparkSession)
    shards = (
        functools.reduce(DataFrame.unionByName, final_shards)
        .repartition(*_SHARD_KEYS)
        .sortWithinPartitions(_SHARD_KEYS)
    )
    return shards.mapInArrow(build_edges, "a long, b long")


def _assign_groups(
    docs: DataFrame,
    shingle_words: int,
    max_distance: int,
    id_column: str,
    text_column: str,
) -> DataFrame:
    """Return each `row` (id, text_hash) with its `fingerprint` and its group's `first` row and `size` (null if 1)."""
    fingerprint_udf = make_text_udf(
        docs.sparkSession,
        lambda texts: [
            compute_fingerprint(text, shingle_words) for text in to_utf8_bytes(texts)
        ],
        "long",
    )
    doc_id = F.col(id_column)
    row_key = F.struct(
        doc_id.isNull().alias("no_id"),
        doc_id.alias("id"),
        F.xxhash64(text_column).alias("text_hash"),
    )
    fingerprints = materialize_to_parquet(
        docs.select(
            row_key.alias("row"), fingerprint_udf(text_column).alias("fingerprint")
        )
    )
    components = prepare_skew_join_lookup(
        connected_components(build_fingerprint_edges(fingerprints, max_distance))
    )
    members = fingerprints.join(
        components.toDF("fingerprint", "component"), "fingerprint", "left"
    )
    members = materialize_to_parquet(
        members.withColumn("component", F.coalesce("component", "fingerprint"))
    )
    group_stats = members.groupBy("component").agg(
        F.min("row").alias("first"), F.count("*").alias("size")
    )
    members = members.join(
        prepare_skew_join_lookup(group_stats.filter("size > 1")), "component", "left"
    )
    return members.withColumn("first", F.coalesce("first", "row"))


def _assign_shards(
    members: DataFrame, masks: list[int], max_distance: int
) -> DataFrame:
    """Assign each distinct fingerprint to one shard per refinement of its masks."""
    refinements = F.create_map(
        *(
            literal
            for mask in masks
            for literal in (
                F.lit(mask).cast("long"),
                F.lit(_refine_mask(mask, max_distance)).cast("array<long>"),
            )
        )
    )
    refined_masks = F.array_distinct(
        F.flatten(F.transform(F.collect_set("mask"), lambda mask: refinements[mask]))
    )
    assignments = materialize_to_parquet(
        members.groupBy("fingerprint").agg(refined_masks.alias("masks"))
    )
    assignments = assignments.select("fingerprint", F.explode("masks").alias("mask"))
    return assignments.withColumn(
        "masked", F.col("fingerprint").bitwiseAND(F.col("mask"))
    )


def _refine_mask(mask: int, max_distance: int) -> list[int]:
    """Split the unset bits of `mask` into d + 2 blocks and return `mask` with each pair set, as signed integers."""
    bits = np.int64(1) << np.arange(_BITS)
    blocks = [
        int(np.bitwise_or.reduce(block))
        for block in np.array_split(bits[bits & mask == 0], max_distance + 2)
    ]
    return [mask | block_a | block_b for block_a, block_b in combinations(blocks, 2)]


def _find_candidate_pairs(
    fingerprints: np.ndarray, masks: np.ndarray, shard_ids: np.ndarray, min_shared: int
) -> tuple[np.ndarray, ...]:
    """Return the pairs of row indices that are in the same shard and match in at least `min_shared` byte positions."""
    is_fixed = masks.view(np.uint8).reshape(-1, _BYTES) == 0xFF
    # Bytes fixed across the shard count as matches without being indexed. Cap them below `min_shared` so that a pair
    # must still share at least one posting list.
    is_implicit = is_fixed & (is_fixed.cumsum(axis=1) < min_shared)
    rows, positions = np.nonzero(~is_implicit)
    posting_keys = (shard_ids[rows] * _BYTES + positions) * 256 + fingerprints.view(
        np.uint8
    ).reshape(-1, _BYTES)[rows, positions]
    order = np.argsort(posting_keys, kind="stable")
    rows = rows[order]
    posting_keys = posting_keys[order]
    next_indices = np.arange(1, len(rows) + 1)
    pair_counts = (
        np.searchsorted(posting_keys, posting_keys, side="right") - next_indices
    )
    encoded_pairs = (
        np.repeat(rows, pair_counts) * len(fingerprints)
        + rows[concat_ranges(next_indices, pair_counts)]
    )
    pairs, shared_counts = np.unique(encoded_pairs, return_counts=True)
    a, b = np.divmod(pairs, len(fingerprints))
    is_candidate = shared_counts + is_implicit.sum(axis=1)[a] >= min_shared
    return a[is_candidate], b[is_candidate]


def _label_components(n_nodes: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    labels = np.arange(n_nodes)
    while (labels[a] != labels[b]).any():
        np.minimum.at(labels, a, labels[b])
        np.minimum.at(labels, b, labels[a])
        labels = labels[labels]
    return labels
