"""Detect misspelt payee names, which split a doctor's statement or fail to match the registry."""

import itertools
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feewright.functions.flags import is_payable
from feewright.functions.text import normalize_whitespace, strip_accents
from feewright.storage.workspace import prepare_skew_join_lookup, pin
from feewright.tasks import repartition_jobs

MAX_EDIT_DISTANCE = 2

_NUM_SEGMENTS = 5
# Blocks with more names than this on both sides are split further before pairwise comparison.
_BLOCK_SIDE = 16


def spelling_variants(ledger: DataFrame) -> DataFrame:
    """Return payee spellings that normalize to the same `folded_name`, with that name's most frequent spelling."""
    spellings = (
        ledger.filter(F.isnotnull("payee"))
        .groupBy("payee")
        .agg(
            F.count("*").alias("row_count"),
            F.count_if(is_payable()).alias("payable_rows"),
        )
        .withColumn(
            "folded_name", normalize_whitespace(F.lower(strip_accents(F.col("payee"))))
        )
    )
    name_window = Window.partitionBy("folded_name")
    most_frequent = F.min(F.struct(-F.col("row_count"), "payee")).over(name_window)[
        "payee"
    ]
    grouped = spellings.withColumns(
        {"main_spelling": most_frequent, "spellings": F.count("*").over(name_window)}
    )
    return grouped.filter("spellings > 1").select(
        "payee", "folded_name", "main_spelling", "row_count", "payable_rows"
    )


def suggest_registered_names(visits: DataFrame, registry: DataFrame) -> DataFrame:
    """Suggest the closest registered name within edit distance 2 for each unregistered payee, ignoring case."""
    registered = registry.filter(F.isnotnull("payee")).select("payee").distinct()
    unregistered = (
        visits.filter(F.isnotnull("payee"))
        .select("payee")
        .distinct()
        .join(registered, "payee", "left_anti")
    )
    unregistered = pin(unregistered.withColumn("wanted", F.lower("payee")))
    name_lookup = registered.groupBy(F.lower("payee").alias("known"))
    name_lookup = pin(
        name_lookup.agg(F.min("payee").alias("name"), F.count("*").alias("spellings"))
    )
    best_matches = (
        find_fuzzy_matches(
            unregistered.select("wanted").distinct(), name_lookup.select("known")
        )
        .join(name_lookup, "known")
        .groupBy("wanted")
        .agg(
            F.min(F.struct("distance", "name")).alias("best"),
            F.sum("spellings").alias("candidates"),
        )
    )
    return unregistered.join(best_matches, "wanted", "left").selectExpr(
        "payee",
        "best.name AS suggested_name",
        "best.distance",
        "coalesce(candidates, 0) AS candidates",
    )


def find_fuzzy_matches(
    queries: DataFrame, references: DataFrame, block_side: int = _BLOCK_SIDE
) -> DataFrame:
    """Return all query/reference pairs within edit distance 2 as (`wanted`, `known`, `distance`).

    Both inputs are single-column DataFrames of distinct strings. Two edits affect at most two of a string's
    five segments, so matching strings share the other three. Those three form the blocking key, and only
    strings in the same block are compared. Oversized blocks, such as those caused by a common prefix, are
    split recursively by applying the same scheme to the two remaining segments.
    """
    entries = queries.toDF("text").selectExpr("text", "true AS is_wanted")
    entries = entries.unionByName(
        references.toDF("text").selectExpr("text", "false AS is_wanted")
    )
    entries = entries.selectExpr("*", "0L AS block", "text AS rest")
    final_blocks = []
    while not final_blocks or not entries.isEmpty():
        # The input is small but expands to many rows, so Spark would not parallelize this step on its own.
        entries = _expand_segment_combinations(repartition_jobs(entries))
        blocks = entries.groupBy("block").agg(
            F.expr(
                "least(count_if(is_wanted), count_if(NOT is_wanted)) AS smaller_side"
            ),
            F.expr("max(length(rest)) FILTER (WHERE NOT is_wanted) AS rest_length"),
        )
        # Once the remainder is this short, the strings in a block are all similar and splitting cannot help.
        is_oversized = f"smaller_side > {block_side} AND rest_length > {MAX_EDIT_DISTANCE} AS is_crowded"
        blocks = prepare_skew_join_lookup(
            blocks.filter("smaller_side > 0").selectExpr("block", is_oversized)
        )
        entries = pin(entries.join(blocks, "block"))
        final_blocks.append(entries.filter("NOT is_crowded"))
        entries = entries.filter("is_crowded").distinct()

    block_members = reduce(DataFrame.unionByName, final_blocks)
    left = block_members.filter("is_wanted").selectExpr("block", "text AS wanted")
    right = block_members.filter("NOT is_wanted").selectExpr("block", "text AS known")
    scored_pairs = left.join(right, "block").select(
        "wanted", "known", F.levenshtein("wanted", "known", MAX_EDIT_DISTANCE)
    )
    return (
        scored_pairs.toDF("wanted", "known", "distance")
        .filter("distance >= 0")
        .distinct()
    )


def _expand_segment_combinations(entries: DataFrame) -> DataFrame:
    """Emit one row for each way that edits could affect two segments of `rest`."""

    def combinations_sql(max_length_delta: int) -> str:
        # Edited segments may be longer or shorter in the query string than in the reference string.
        length_deltas = itertools.product(
            range(-max_length_delta, max_length_delta + 1), repeat=2
        )
        combinations = itertools.product(
            itertools.combinations(range(_NUM_SEGMENTS), 2), length_deltas
        )
        structs = (
            f"struct({i}, {j}, {a}, {b})"
            for (i, j), (a, b) in combinations
            if abs(a) + abs(b) <= max_length_delta
        )
        return f"array({', '.join(structs)})"

    def segment_start_sql(segment: str) -> str:
        return f"CAST((length(rest) - grown_i - grown_j) * ({segment}) DIV {_NUM_SEGMENTS} AS int)"

    expanded = entries.selectExpr(
        "*",
        f"inline(IF(is_wanted, {combinations_sql(MAX_EDIT_DISTANCE)}, {combinations_sql(0)})) AS (i, j, grown_i, grown_j)",
    )
    with_bounds = expanded.selectExpr(
        "*",
        f"{segment_start_sql('i')} AS i_start",
        f"{segment_start_sql('i + 1')} + grown_i AS i_end",
        f"{segment_start_sql('j')} + grown_i AS j_start",
        f"{segment_start_sql('j + 1')} + grown_i + grown_j AS j_end",
    ).filter(
        "length(rest) >= grown_i + grown_j AND i_start <= i_end AND j_start <= j_end"
    )
    unchanged_segments = "left(rest, i_start), substr(rest, i_end + 1, j_start - i_end), substr(rest, j_end + 1)"
    return with_bounds.selectExpr(
        "text",
        "is_wanted",
        f"xxhash64(block, length(rest) - grown_i - grown_j, i, j, {unchanged_segments}) AS block",
        "substr(rest, i_start + 1, i_end - i_start) || substr(rest, j_start + 1, j_end - j_start) AS rest",
    )
