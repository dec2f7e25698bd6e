"""Substring deduplication using seed-and-extend with winnowing (Schleimer, Wilkerson and Aiken, 2003).

A word is removed if it is part of a passage of at least `min_words` words that also occurs elsewhere, including in the
same document. All occurrences are removed.

1. *Seed.* Each window of `min_words` words selects its lowest-hash n-gram of `seed_words` words, so copies of a passage
   select the same seeds. An anchor is a selected seed occurrence, and its *reach* is the span of the windows that
   selected it.
2. *Join.* Anchors are joined on their seed. Most seeds are unique and are dropped before any text is shuffled.
3. *Extend.* Anchors with identical reaches match in full and are reduced to one representative. The rest are extended
   left and right, word by word, while another anchor with the same seed still matches. Pairs are never enumerated.
4. *Merge.* Matches of at least `min_words` words are merged with those of neighbouring anchors into maximal spans.

To handle skew, the anchors of a hot seed (too frequent for one task) are each extended against a single pivot instead,
without being colocated. A window that extends past the point where its anchor diverges from the pivot can only match
an anchor that diverges in the same way, so it is re-keyed with a longer seed. This splits the hot key, repeatedly if
necessary, without losing matches.
"""

import functools
from collections import Counter
from collections.abc import Iterable, Iterator
from itertools import groupby, takewhile
from operator import eq

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from feewright.llm.batches import (
    concat_ranges,
    rolling_hashes,
    make_text_udf,
    to_utf8_bytes,
    rebatch_by_group,
)
from feewright.llm.columns import null_safe_join, let, sanitize_text, split_words
from feewright.llm.hot_keys import skew_join_counts
from feewright.session import session_settings
from feewright.storage.workspace import prepare_skew_join_lookup, materialize_to_parquet
from feewright.tasks import Record

MIN_WORDS = 35
SEED_WORDS = 12
HOT_SEED_THRESHOLD = 1000

_DOC_KEYS = ["id", "text_hash"]
_MATCH_COLUMNS = [*_DOC_KEYS, "start", "length"]
_ANCHOR_PASSAGE_COLUMNS = [*_MATCH_COLUMNS, "offset", "passage", "seed"]
_ANCHORS_SCHEMA = (
    "array<struct<start: int, length: int, offset: int, seed: bigint, reach: bigint>>"
)
_RESULT_SCHEMA = "struct<text: string, n_words: bigint, n_removed: bigint, repeats: array<struct<start: int, end: int>>>"
_WINNOW_BATCH_SIZE = 1 << 14
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def remove_duplicate_substrings(
    docs: DataFrame,
    min_words: int = MIN_WORDS,
    seed_words: int = SEED_WORDS,
    crowd: int = HOT_SEED_THRESHOLD,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Remove duplicate passages and return each row's id, remaining `text`, `n_words`, `n_removed` and `repeats`.

    `repeats` holds zero-based word spans [start, end), with overlapping or adjacent spans merged. Each span is removed
    along with its trailing whitespace, and the rest of the text is unchanged. `seed_words` and `crowd` (the maximum
    number of anchors per seed sent to one task) affect only performance.

    Null text is treated as empty. Duplicate rows match each other and are all returned. Ids may be null or non-unique.
    """
    if not 1 <= seed_words <= min_words:
        raise ValueError("a seed has from one word to as many as a repeat")
    spark = docs.sparkSession
    text = sanitize_text(text_column)
    texts = docs.select(
        F.col(id_column).alias("id"),
        F.hash(text).alias("text_hash"),
        text.alias("text"),
    )

    anchors_udf = make_text_udf(
        spark,
        functools.partial(_extract_anchors, min_words, seed_words),
        _ANCHORS_SCHEMA,
    )
    with session_settings(spark, _SHUFFLE_CLEANUP_CONF):
        anchors = materialize_to_parquet(
            texts.select(*_DOC_KEYS, F.inline(anchors_udf("text")))
        )
        shared_seeds = prepare_skew_join_lookup(
            anchors.groupBy("seed").agg(F.count("*").alias("uses")).filter("uses > 1")
        )
        candidates = materialize_to_parquet(
            skew_join_counts(anchors, shared_seeds, "uses")
        )
        first_anchor = F.min(F.struct(*_MATCH_COLUMNS, "offset")).alias("first")
        reaches = materialize_to_parquet(
            candidates.groupBy("seed", "uses", "reach").agg(
                F.count("*").alias("copies"), first_anchor
            )
        )
        duplicates = prepare_skew_join_lookup(
            reaches.filter("copies > 1").select("seed", "reach", "copies")
        )
        to_extend = materialize_to_parquet(
            _fetch_passages(
                texts, reaches.filter("copies < uses").select("seed", "first.*")
            )
        )
        matches = (
            skew_join_counts(candidates, duplicates, "copies")
            .select(_MATCH_COLUMNS)
            .union(_extend_anchors(to_extend, min_words, crowd))
        )

    remove_spans_udf = make_text_udf(spark, _remove_matched_spans, _RESULT_SCHEMA)
    with_matches = _join_collected_values(
        texts, matches, F.struct("start", "length"), "left"
    )
    return with_matches.select(
        "id", remove_spans_udf("text", "attached").alias("cut")
    ).select(F.col("id").alias(id_column), "cut.*")


def _join_collected_values(
    texts: DataFrame, values_df: DataFrame, value: Column, how: str
) -> DataFrame:
    """Join each text to the set of its values in `values_df`. Each set has at most a few values per word."""
    values_by_doc = (
        values_df.groupBy(_DOC_KEYS)
        .agg(F.collect_set(value))
        .toDF("owner_id", "owner_hash", "attached")
    )
    return null_safe_join(
        texts,
        values_by_doc,
        {"owner_id": F.col("id"), "owner_hash": F.col("text_hash")},
        how,
    )


def _fetch_passages(texts: DataFrame, anchors: DataFrame) -> DataFrame:
    """Add a `passage` column containing the words in each anchor's reach."""
    with_anchors = _join_collected_values(
        texts, anchors, F.struct("seed", "start", "length", "offset"), "inner"
    )

    def add_passages(words: Column) -> Column:
        return F.transform(
            "attached",
            lambda a: a.withField(
                "passage", F.concat_ws(" ", F.slice(words, a["start"] + 1, a["length"]))
            ),
        )

    return with_anchors.select(
        *_DOC_KEYS, F.inline(let(split_words("text"), add_passages))
    ).select(_ANCHOR_PASSAGE_COLUMNS)


def _extend_anchors(anchors: DataFrame, min_words: int, crowd: int) -> DataFrame:
    """Find matches among the anchors' passages, splitting hot seeds first."""
    longest = F.max(F.struct("length", *_DOC_KEYS, "start", "offset", "passage")).alias(
        "pivot"
    )
    matches, cold_anchors = [], []
    while True:
        pivots = prepare_skew_join_lookup(
            anchors.groupBy("seed")
            .agg(F.count("*").alias("size"), longest)
            .filter(f"size > {crowd}")
        )
        if pivots.isEmpty():
            break
        cold_anchors.append(anchors.join(pivots, "seed", "anti"))
        extend_batches = functools.partial(_extend_against_pivots, min_words)
        extended = materialize_to_parquet(
            anchors.join(pivots, "seed").mapInArrow(extend_batches, anchors.schema)
        )
        matches.append(extended.filter("seed IS NULL").select(_MATCH_COLUMNS))
        anchors = extended.filter("seed IS NOT NULL")
    cold_matches = _extend_by_seed_group(
        functools.reduce(DataFrame.unionByName, cold_anchors, anchors), min_words
    )
    return functools.reduce(DataFrame.union, matches, cold_matches)


def _extend_against_pivots(
    min_words: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Extend each anchor against its pivot.

    Emit both sides of the match as rows with a null seed, plus up to two new anchors for the unmatched windows.
    """
    for batch in batches:
        matches, new_anchors = set(), []
        for anchor in batch.to_pylist():
            pivot = anchor["pivot"]
            left, right = (
                sum(takewhile(bool, map(eq, *sides)))
                for sides in zip(_split_at_seed(anchor), _split_at_seed(pivot))
            )
            locations = {
                (row["id"], row["text_hash"], row["start"] + row["offset"] - left)
                for row in (anchor, pivot)
            }
            if left + right >= min_words and len(locations) == 2:
                matches.update((*location, left + right) for location in locations)
            new_anchors += _reanchor_unmatched_windows(
                anchor, anchor["offset"] - left, anchor["offset"] + right, min_words
            )
        rows = [*new_anchors, *(dict(zip(_MATCH_COLUMNS, match)) for match in matches)]
        yield pa.RecordBatch.from_pylist(
            rows,
            pa.schema((name, batch[name].type) for name in _ANCHOR_PASSAGE_COLUMNS),
        )


def _split_at_seed(anchor: Record) -> tuple[list[str], list[str]]:
    """Split an anchor's passage at the start of its seed into left words (reversed) and right words."""
    words = anchor["passage"].split(" ")
    return words[: anchor["offset"]][::-1], words[anchor["offset"] :]


def _reanchor_unmatched_windows(
    anchor: Record, match_start: int, match_end: int, min_words: int
) -> Iterator[Record]:
    """Yield anchors for the windows that start before `match_start` and for the rest that end after `match_end`.

    Each new seed extends the old one through the first word outside the match, which all of its windows contain.
    """
    words = anchor["passage"].split(" ")
    offset = anchor["offset"]
    left_span = (
        0,
        min(match_start - 1 + min_words, len(words)),
        ["left", *words[match_start - 1 : offset]],
    )
    right_span = (
        max(match_start, match_end + 1 - min_words),
        len(words),
        ["right", *words[offset : match_end + 1]],
    )
    for start, end, seed_extension in (left_span, right_span):
        if end - start >= min_words:
            seed = (
                xxh3_64_intdigest(" ".join(seed_extension), anchor["seed"] % 2**64)
                - 2**63
            )
            reach = {
                "start": anchor["start"] + start,
                "length": end - start,
                "offset": offset - start,
            }
            yield anchor | reach | {"passage": " ".join(words[start:end]), "seed": seed}


def _extend_by_seed_group(anchors: DataFrame, min_words: int) -> DataFrame:
    def extend_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, group_ids in rebatch_by_group(batches, ["seed"]):
            passages, offsets, spans = (
                to_utf8_bytes(batch["passage"]),
                batch["offset"].to_pylist(),
                [],
            )
            for _, rows in groupby(
                range(batch.num_rows), group_ids.tolist().__getitem__
            ):
                occurrences = {
                    row: (passages[row].split(), offsets[row]) for row in rows
                }
                spans += _extend_seed(occurrences, min_words)
            rows, starts, ends = np.array(spans, np.int32).reshape(-1, 3).T
            matches = batch.select(_DOC_KEYS).take(rows)
            matches = matches.append_column(
                "start", pa.array(batch["start"].to_numpy()[rows] + starts)
            )
            yield matches.append_column("length", pa.array(ends - starts))

    return (
        anchors.repartition("seed")
        .sortWithinPartitions("seed")
        .mapInArrow(extend_batches, anchors.select(_MATCH_COLUMNS).schema)
    )


def _extend_seed(
    occurrences: dict[int, tuple[list[bytes], int]], min_words: int
) -> list[list[int]]:
    """Return [row, start, end] for each match among one seed's occurrences, given as (words, seed offset).

    Two occurrences match for a words to the left and b to the right if they share the left trie node at depth a and the
    right one at depth b. Only windows of exactly `min_words` are looked up; longer matches are runs of those windows.
    """
    left_trie, right_trie, extensions = {}, {}, []
    for row, (words, offset) in occurrences.items():
        left = _walk_trie(left_trie, reversed(words[:offset]))
        right = _walk_trie(right_trie, words[offset:])
        for start in range(len(words) - min_words + 1):
            extensions.append(
                (row, start, (left[offset - start], right[start + min_words - offset]))
            )
    window_counts = Counter(node_pair for _, _, node_pair in extensions)
    matches: list[list[int]] = []
    for row, start, node_pair in extensions:
        if window_counts[node_pair] == 1:
            continue
        if matches and matches[-1][0] == row:
            matches[-1][2] = start + min_words
        else:
            matches.append([row, start, start + min_words])
    return matches


def _walk_trie(trie: dict[tuple[int, bytes], int], words: Iterable[bytes]) -> list[int]:
    """Insert `words` into `trie` and return the node ids along the path. Equal prefixes share the same nodes."""
    nodes = [0]
    for word in words:
        nodes.append(trie.setdefault((nodes[-1], word), len(trie) + 1))
    return nodes


def _extract_anchors(min_words: int, seed_words: int, texts: pa.Array) -> pa.Array:
    """Return each text's anchors: the reach's start and length, the seed's offset within it, and hashes of both."""
    hashes_by_text = [
        np.fromiter(map(xxh3_64_intdigest, text.split()), np.uint64)
        for text in to_utf8_bytes(texts)
    ]
    word_hashes = np.concatenate(hashes_by_text)
    bounds = np.cumsum([0, *map(len, hashes_by_text)])
    windows = concat_ranges(bounds[:-1], np.maximum(np.diff(bounds) - min_words + 1, 0))
    seeds = rolling_hashes(word_hashes, seed_words)
    seed_positions = windows.copy()
    for batch_start in range(0, len(windows), _WINNOW_BATCH_SIZE):
        batch = slice(batch_start, batch_start + _WINNOW_BATCH_SIZE)
        seed_positions[batch] += sliding_window_view(seeds, min_words - seed_words + 1)[
            windows[batch]
        ].argmin(axis=1)

    run_starts = np.flatnonzero(np.diff(seed_positions, prepend=-1))
    starts = windows[run_starts]
    lengths = np.diff(run_starts, append=len(windows)) + min_words - 1
    reach_hashes = [
        xxh3_64_intdigest(word_hashes[start : start + n])
        for start, n in zip(starts.tolist(), lengths.tolist())
    ]
    list_offsets = np.searchsorted(starts, bounds)
    fields = {
        "start": (starts - np.repeat(bounds[:-1], np.diff(list_offsets))).astype(
            np.int32
        ),
        "length": lengths.astype(np.int32),
        "offset": (seed_positions[run_starts] - starts).astype(np.int32),
        "seed": seeds[seed_positions[run_starts]].view(np.int64),
        "reach": np.array(reach_hashes, np.uint64).view(np.int64),
    }
    return pa.ListArray.from_arrays(
        list_offsets, pa.StructArray.from_arrays(list(fields.values()), list(fields))
    )


def _remove_matched_spans(texts: pa.Array, matches: pa.Array) -> list[tuple]:
    results = []
    for text, text_matches in zip(to_utf8_bytes(texts), matches.to_pylist()):
        chars = np.frombuffer(b" " + text, np.uint8)
        is_space = (chars == 0x20) | ((chars >= 0x09) & (chars <= 0x0D))
        word_starts = np.append(np.flatnonzero(is_space[:-1] > is_space[1:]), len(text))
        spans = _merge_spans(
            (match["start"], match["start"] + match["length"])
            for match in text_matches or ()
        )
        boundaries = [
            0,
            *(word_starts[word_index] for span in spans for word_index in span),
            len(text),
        ]
        remaining_text = b"".join(
            text[start:end] for start, end in zip(boundaries[::2], boundaries[1::2])
        )
        results.append(
            (
                remaining_text,
                len(word_starts) - 1,
                sum(end - start for start, end in spans),
                spans,
            )
        )
    return results


def _merge_spans(spans: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    merged: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = merged[-1][0], max(merged[-1][1], end)
        else:
            merged.append((start, end))
    return merged
