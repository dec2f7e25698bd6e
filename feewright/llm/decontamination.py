"""Benchmark decontamination by q-gram filtering (Rasmussen, Stoye and Myers, 2006).

A document leaks a benchmark item if it contains any `window`-character substring of the item, within a maximum edit
distance. Texts are case-folded before comparison, and each run of non-alphanumeric characters becomes one space.

By the q-gram lemma, a window of w characters and a text within e edits of it share at least w + 1 - q(e + 1)
q-grams, on at most e + 1 adjacent diagonals. Shared q-grams are counted in bands of 2e diagonals that overlap by
half, so one band contains them all. Only windows that meet this threshold are aligned, within their band. The filter
is lossless: the result is the same as aligning every window with every document.

Tasks index the benchmark in size-bounded blocks and write the indexes to shared storage. The documents are scanned
once per block, and each task loads only that block's index.
"""

import functools
import pickle
import uuid
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feewright.llm.batches import (
    to_alnum_code_points,
    prepare_session,
    concat_ranges,
    rolling_hashes,
    make_text_udf,
)
from feewright.llm.columns import null_safe_join, sanitize_text
from feewright.storage import filesystem
from feewright.storage.workspace import new_temp_folder

BLOCK_CHARS = 2_000_000

_LEAKS = "array<struct<item_id: bigint, edits: int, coverage: double>>"
# Each benchmark shard ends with a partial block that still costs a full scan, so use several blocks per shard.
_BLOCKS_PER_SHARE = 8
# Repeated to separate documents when they are concatenated for a scan. Case-folded text never contains it.
_FENCE = "A"
# Characters per scan chunk. A chunk is split further if it has more than _MAX_HITS q-gram hits in the block.
_SCAN_CHARS = 1 << 17
_MAX_HITS = 1 << 20
_ALIGNED_AT_ONCE = 1 << 14


@dataclass(frozen=True)
class LeakRule:
    """Matching parameters for leak detection.

    Items shorter than `window` must match in full, with proportionally fewer edits allowed. Items shorter than
    `min_chars` are too short to indicate contamination and never match.
    """

    window: int = 64
    max_edits: int = 4
    q: int = 11
    min_chars: int = 24

    def __post_init__(self):
        if (
            not 4 <= self.q <= self.min_chars
            or not 0 <= self.max_edits < self.window // self.q
        ):
            raise ValueError(
                "the lemma needs 4 <= q <= min_chars and q * (max_edits + 1) <= window"
            )


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: LeakRule = LeakRule(),
    block_chars: int = BLOCK_CHARS,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return one row per `docs` row and leaked `benchmark` item (item_id, text), without shuffling the documents.

    `edits` is the minimum edit distance over all windows, and `coverage` is the fraction of the item covered by
    matching windows. Null and empty texts on either side never match. Benchmark rows are deduplicated.
    """
    scan_columns = _build_scan_columns(benchmark, rule, block_chars, text_column)
    return functools.reduce(
        DataFrame.union,
        (docs.select(id_column, F.inline(leaks)) for leaks in scan_columns),
    )


def flag_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: LeakRule = LeakRule(),
    block_chars: int = BLOCK_CHARS,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each row's id, a `contaminated` flag, the leaked `item_ids` and their maximum `coverage`.

    Rows with the same id, including a null id, get the same result.
    """
    leaks = find_leaks(docs, benchmark, rule, block_chars, id_column, text_column)
    leaks = leaks.groupBy(F.col(id_column).alias("leaking")).agg(
        F.sort_array(F.collect_set("item_id")).alias("item_ids"),
        F.max("coverage").alias("coverage"),
    )
    return null_safe_join(
        docs.select(id_column), leaks, {"leaking": F.col(id_column)}, "left"
    ).select(
        id_column,
        F.col("coverage").isNotNull().alias("contaminated"),
        F.coalesce("item_ids", F.array()).alias("item_ids"),
        F.coalesce("coverage", F.lit(0.0)).alias("coverage"),
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: LeakRule = LeakRule(),
    block_chars: int = BLOCK_CHARS,
    text_column: str = "text",
) -> DataFrame:
    """Drop rows that leak a benchmark item. A single block needs only a filter; more blocks add one anti join."""
    first_scan, *other_scans = _build_scan_columns(
        benchmark, rule, block_chars, text_column
    )
    clean_docs = docs.filter(F.size(first_scan) == 0)
    if not other_scans:
        return clean_docs
    digests = (
        docs.filter(F.size(leaks) > 0).select(F.sha2(text_column, 256).alias("digest"))
        for leaks in other_scans
    )
    rows = clean_docs.select(
        F.struct("*").alias("row"),
        F.sha2(sanitize_text(text_column), 256).alias("digest"),
    )
    return rows.join(
        functools.reduce(DataFrame.union, digests), "digest", "anti"
    ).select("row.*")


def _build_scan_columns(
    benchmark: DataFrame, rule: LeakRule, block_chars: int, text_column: str
) -> list[Column]:
    """Build one column expression per benchmark block, each returning the leaks in a row's text."""
    blocks = _store_blocks(benchmark, rule, block_chars)
    scan_columns = [
        make_text_udf(benchmark.sparkSession, block.leaks, _LEAKS)(text_column)
        for block in blocks
    ]
    return scan_columns or [F.array().cast(_LEAKS)]


@dataclass
class _StoredBlock:
    """Reference to a block's index in shared storage, loaded once per scan task."""

    location: str

    @functools.cached_property
    def index(self) -> "GramIndex":
        return pickle.loads(filesystem.read_file(self.location))

    def leaks(self, texts: pa.Array) -> list[list[tuple[int, int, float]]]:
        return self.index.leaks(texts)


def _store_blocks(
    benchmark: DataFrame, rule: LeakRule, block_chars: int
) -> list[_StoredBlock]:
    """Shard the benchmark, then build and write block indexes on the executors. Only file paths are collected."""
    prepare_session(benchmark.sparkSession)
    folder = new_temp_folder(benchmark.sparkSession, "benchmark-blocks")

    def index_shard(shard: pa.Table) -> pa.Table:
        locations = []
        for block in _split_into_blocks(
            zip(shard["item_id"].to_pylist(), shard["text"].to_pylist()), block_chars
        ):
            locations.append(f"{folder}/{uuid.uuid4().hex}")
            filesystem.write_file(locations[-1], [pickle.dumps(GramIndex(block, rule))])
        return pa.table({"location": locations})

    items = benchmark.select("item_id", sanitize_text("text").alias("text"))
    total_chars = items.agg(F.sum(F.length("text"))).first()[0] or 0
    num_shards = 1 + total_chars // (_BLOCKS_PER_SHARE * block_chars)
    sharded_items = items.distinct().withColumn(
        "share", F.pmod(F.xxhash64("item_id", "text"), F.lit(num_shards))
    )
    block_locations = sharded_items.groupBy("share").applyInArrow(
        index_shard, "location string"
    )
    return [_StoredBlock(row.location) for row in block_locations.collect()]


def _split_into_blocks(
    items: Iterable[tuple[int, str]], block_chars: int
) -> Iterator[list[tuple[int, str]]]:
    """Yield blocks of at most `block_chars` characters. An oversized item gets its own block."""
    block, size = [], 0
    for item_id, text in items:
        if block and size + len(text) > block_chars:
            yield block
            block, size = [], 0
        block.append((item_id, text))
        size += len(text)
    yield block


class GramIndex:
    """Positional q-gram index over the concatenated items of one block."""

    def __init__(self, items: list[tuple[int, str]], rule: LeakRule):
        normalized = [
            (item_id, _normalize_text(f" {text.casefold()} ")[1:-1])
            for item_id, text in items
        ]
        normalized = [
            (item_id, chars)
            for item_id, chars in normalized
            if len(chars) >= rule.min_chars
        ]
        self.rule = rule
        self.band_step = max(rule.max_edits, 1)
        self.item_ids = [item_id for item_id, _ in normalized]
        self.chars = np.concatenate(
            [np.empty(0, np.uint32), *(chars for _, chars in normalized)]
        )

        self.lengths = np.array([len(chars) for _, chars in normalized], np.int64)
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.item_at = np.repeat(
            np.arange(len(normalized), dtype=np.int32), self.lengths
        )
        # Per item: the window length, the maximum edits per window and the resulting minimum number of shared q-grams.
        self.windows = np.minimum(self.lengths, rule.window)
        self.budgets = np.minimum(
            rule.max_edits * self.windows // rule.window, self.windows // rule.q - 1
        )
        self.bounds = self.windows + 1 - rule.q * (self.budgets + 1)

        # Sort q-grams by hash. The leading hash bits select a slot, which stores the offset of its first q-gram.
        hashes = rolling_hashes(self.chars, rule.q)
        self.places = np.argsort(hashes).astype(np.int32)
        self.grams = hashes[self.places]
        self.shift = np.uint32(32 - min(len(hashes).bit_length() + 4, 23))
        slot_counts = np.bincount(
            self.grams >> self.shift, minlength=1 << (32 - int(self.shift))
        ).astype(np.int32)
        self.occupied = slot_counts > 0
        self.slot_starts = np.insert(np.cumsum(slot_counts, dtype=np.int32), 0, 0)

    def leaks(self, texts: pa.Array) -> list[list[tuple[int, int, float]]]:
        """Return the leaked items for each text as (item_id, edits, coverage) tuples."""
        separator = _FENCE * (self.rule.max_edits + 1)
        chars = _normalize_text(
            f" {separator} ".join(
                ["", *(text.casefold() for text in texts.to_pylist()), ""]
            )
        )
        text_starts = np.flatnonzero(chars == ord(_FENCE))[:: len(separator)]
        matches: dict[tuple[int, int], dict[int, int]] = {}
        for window_starts, band_starts in self._candidates(chars):
            items = self.item_at[window_starts]
            edits = self._align(chars, window_starts, band_starts)
            is_match = edits <= self.budgets[items]
            docs = (
                np.searchsorted(
                    text_starts, band_starts + self.band_step + self.windows[items] // 2
                )
                - 1
            )
            for doc, item, start, cost in np.stack(
                [docs, items, window_starts, edits], axis=1
            )[is_match].tolist():
                costs = matches.setdefault((doc, item), {})
                costs[start] = min(cost, costs.get(start, cost))

        leaks = [[] for _ in range(len(texts))]
        for (doc, item), costs in sorted(matches.items()):
            covered_chars = (
                np.minimum(np.diff(sorted(costs)), self.windows[item]).sum()
                + self.windows[item]
            )
            leaks[doc].append(
                (
                    self.item_ids[item],
                    min(costs.values()),
                    covered_chars / self.lengths[item],
                )
            )
        return leaks

    def _candidates(self, chars: np.ndarray) -> Iterator[np.ndarray]:
        """Yield batches of candidate windows to align, as window starts in the block and band starts in `chars`."""
        pending = np.empty((2, 0), np.int64)
        for text_offsets, block_offsets in self._shared_grams(chars):
            pending = np.hstack(
                [pending, self._windows_reaching_bound(text_offsets, block_offsets)]
            )
            while pending.shape[1] >= _ALIGNED_AT_ONCE:
                yield pending[:, :_ALIGNED_AT_ONCE]
                pending = pending[:, _ALIGNED_AT_ONCE:]
        if pending.size:
            yield pending

    def _shared_grams(
        self, chars: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield matching q-gram offsets in `chars` and in the block, in chunks that overlap by a full match length."""
        overlap = self.rule.window + self.rule.max_edits
        chunks = [(start, _SCAN_CHARS) for start in range(0, len(chars), _SCAN_CHARS)]
        while chunks:
            start, size = chunks.pop()
            hashes = rolling_hashes(chars[start : start + size + overlap], self.rule.q)
            slots = hashes >> self.shift
            offsets = np.flatnonzero(self.occupied.take(slots))
            first_entries = self.slot_starts[slots[offsets]]
            counts = self.slot_starts[slots[offsets] + 1] - first_entries
            if counts.sum() > _MAX_HITS and size > overlap:
                chunks += [(start, size // 2), (start + size // 2, size // 2)]
                continue
            offsets = np.repeat(offsets, counts)
            entries = concat_ranges(first_entries, counts)
            is_match = hashes[offsets] == self.grams[entries]
            yield start + offsets[is_match], self.places[entries[is_match]]

    def _windows_reaching_bound(
        self, text_offsets: np.ndarray, block_offsets: np.ndarray
    ) -> np.ndarray:
        """Find windows that meet their q-gram threshold t: they span t consecutive hits in (band, offset) order."""
        stride = len(self.chars) + 2 * self.rule.window
        hits = (text_offsets - block_offsets) // self.band_step * stride + block_offsets
        hits = np.sort(np.concatenate([hits, hits - stride]))
        bands, offsets = np.divmod(hits, stride)
        items = self.item_at[offsets]
        last_indices = np.arange(len(hits)) + self.bounds[items] - 1
        slack = (
            self.windows[items]
            - self.rule.q
            - (hits.take(last_indices, mode="clip") - hits)
        )
        # Emit each window only once, at its first hit, so it must start after the previous hit.
        slack = np.minimum(slack, np.diff(hits, prepend=hits[:1] - stride) - 1)
        min_starts = np.maximum(offsets - slack, self.starts[items])
        max_starts = np.minimum(
            offsets, self.starts[items] + self.lengths[items] - self.windows[items]
        )
        counts = np.where(
            last_indices < len(hits), np.maximum(max_starts - min_starts + 1, 0), 0
        )
        window_starts = concat_ranges(min_starts, counts)
        return np.stack(
            [window_starts, window_starts + np.repeat(bands, counts) * self.band_step]
        )

    def _align(
        self, chars: np.ndarray, window_starts: np.ndarray, band_starts: np.ndarray
    ) -> np.ndarray:
        """Compute the minimum banded edit distance between each window and a substring of `chars`."""
        window_lengths = self.windows[self.item_at[window_starts]]
        diagonals = np.arange(2 * self.band_step, dtype=np.int16)[:, None]
        text = chars.take(
            band_starts + np.arange(self.rule.window + len(diagonals))[:, None],
            mode="clip",
        )
        costs = np.zeros((len(diagonals), len(window_starts)), np.int16)
        for row in range(window_lengths.max()):
            next_costs = costs + (
                text[row : row + len(diagonals)]
                != self.chars.take(window_starts + row, mode="clip")
            )
            np.minimum(next_costs[:-1], costs[1:] + 1, out=next_costs[:-1])
            for diagonal in range(1, len(diagonals)):
                np.minimum(
                    next_costs[diagonal],
                    next_costs[diagonal - 1] + 1,
                    out=next_costs[diagonal],
                )
            costs = np.where(row < window_lengths, next_costs, costs)
        return costs.min(axis=0)


def _normalize_text(text: str) -> np.ndarray:
    chars = to_alnum_code_points(text)
    is_space = chars == ord(" ")
    return chars[~(is_space & np.concatenate([[False], is_space[:-1]]))]
