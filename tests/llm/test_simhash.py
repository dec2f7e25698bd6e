import itertools
import random

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from feewright.llm import simhash
from feewright.llm.queries import simhash_groups
from feewright.session import session_settings
from tests.llm.support import create_df, make_edge_case_rows, generate_text
from tests.support.compare import assert_rows_equal
from tests.support.tables import read_table_rows


def reference_fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = [
        b" ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array([xxh64_intdigest(shingle, 42) for shingle in shingles], np.uint64)
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * np.count_nonzero(hashes & np.uint64(1 << bit)) > len(hashes)
    )


def find_connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            components |= dict.fromkeys(merged := components[a] | components[b], merged)
    return components


def find_near_duplicate_pairs(fingerprints, max_distance):
    return [
        (a, b)
        for a, b in itertools.combinations(set(fingerprints), 2)
        if ((a ^ b) % 2**64).bit_count() <= max_distance
    ]


def reference_groups(rows):
    doc_fingerprints = [(doc_id, reference_fingerprint(text)) for doc_id, text in rows]
    fingerprints = {fingerprint for _, fingerprint in doc_fingerprints}
    components = find_connected_components(
        fingerprints, find_near_duplicate_pairs(fingerprints, 2)
    )
    for doc_id, fingerprint in doc_fingerprints:
        member_ids = [
            other_id
            for other_id, other_fp in doc_fingerprints
            if other_id is not None and other_fp in components[fingerprint]
        ]
        yield doc_id, fingerprint, min(member_ids, default=None)


@pytest.mark.parametrize(
    ("distance", "shard_size"), [(2, 256), (2, 8), (0, 256), (1, 8), (3, 64)]
)
def test_index_components_match_brute_force(spark, distance, shard_size):
    rng, fingerprints = random.Random(distance), []
    for bits in ([*range(64)], [*range(64)], [*range(48, 64)], [*range(3, 64, 4)]):
        base_fingerprint = rng.getrandbits(64)
        flip_masks = (
            sum(1 << bit for bit in rng.sample(bits, rng.randint(1, 6)))
            for _ in range(150)
        )
        fingerprints += [(base_fingerprint ^ mask) - 2**63 for mask in flip_masks]
    fingerprints_df = create_df(spark, zip(fingerprints), "fingerprint long")
    with session_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "100"}
    ):
        edges = simhash.build_fingerprint_edges(
            fingerprints_df, distance, shard_size
        ).collect()
    assert find_connected_components(fingerprints, edges) == find_connected_components(
        fingerprints, find_near_duplicate_pairs(fingerprints, distance)
    )


def test_groups_and_drops_near_duplicates_with_edge_case_rows(spark):
    original = generate_text("original", 1500)
    rows = [(n, f"{original} {generate_text(n, n // 4)}") for n in range(60)] + [
        (60, "A\tB"),
        (61, "a b"),
        *make_edge_case_rows(),
    ]
    docs_df = create_df(spark, rows)
    expected = list(reference_groups(rows))
    expected_signed = [
        (doc_id, (fingerprint + 2**63) % 2**64 - 2**63, group_id)
        for doc_id, fingerprint, group_id in expected
    ]
    assert_rows_equal(simhash.near_duplicate_groups(docs_df), expected_signed)
    assert (
        len({fingerprint for _, fingerprint, group_id in expected if group_id == 0}) > 3
    )

    deduplicated_df = simhash.drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    canonical_rows = {
        row for row, (doc_id, _, group_id) in zip(rows, expected) if doc_id == group_id
    }
    assert_rows_equal(deduplicated_df.select("doc_id", "text"), canonical_rows)


def test_handles_empty_input_and_rejects_excessive_distance(spark):
    assert simhash.drop_near_duplicates(create_df(spark, [])).collect() == []
    with pytest.raises(ValueError, match="share a byte"):
        simhash.build_fingerprint_edges(create_df(spark, [], "fingerprint long"), 8)


def test_query_matches_brute_force(spark, medium_data):
    rows = [
        (doc["doc_id"], doc["text"])
        for doc in read_table_rows(medium_data, "documents")
    ]
    expected = [
        (doc_id, f"{fingerprint:016x}", group_id)
        for doc_id, fingerprint, group_id in reference_groups(rows)
    ]
    assert_rows_equal(simhash_groups(spark, medium_data), expected)
