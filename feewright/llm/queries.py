"""Predefined queries over the text tables in a data directory (see `tables`), using production parameters.

Queries that can be expressed in plain SQL are accompanied by their DuckDB equivalent.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feewright.llm import (
    decontamination,
    html_extraction,
    packing,
    pii,
    quality,
    simhash,
    substrings,
    toxicity,
)
from feewright.llm.columns import split_words
from feewright.llm.pii_labelers import BASE_KINDS
from feewright.llm.tables import read_table
from feewright.llm.url_filter import ALLOW, BLOCK, UrlRule, filter_urls

TOKENIZER_FILE = "byte_bpe_50k.json"

URL_RULES = (
    UrlRule(ALLOW, "org", "/"),
    UrlRule(BLOCK, "example.org", "/es/"),
    UrlRule(BLOCK, "example.org", "/en/1"),
    UrlRule(ALLOW, "com", "/fr/"),
    UrlRule(BLOCK, "com", "/de/"),
)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document with the benchmark items it shares a passage with."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return decontamination.flag_contaminated(docs, benchmark)


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality counts and `kept` flag. `base_failed` marks those too short or too repetitive."""
    report = quality.quality_report(read_table(spark, data_dir, "documents"))
    base_failed = F.arrays_overlap(
        "failed_rules", F.lit(["length", "repeated_words"])
    ).alias("base_failed")
    count_columns = list(quality.COUNTS)
    return report.select(
        "doc_id",
        *count_columns[:5],
        base_failed,
        "kept",
        *count_columns[5:],
        "failed_rules",
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether URL_RULES allow or block each page, either directly or via another URL of the same page."""
    return filter_urls(read_table(spark, data_dir, "pages"), URL_RULES)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained without the labels of `held_out` documents."""
    docs = read_table(spark, data_dir, "documents")
    scores = toxicity.score_toxicity(
        docs, toxicity.train_from_labels(docs, training_labels(spark, data_dir))
    )
    predicted = (F.col("score") >= toxicity.THRESHOLD).cast("int")
    return scores.select(
        "doc_id", _is_holdout().alias("held_out"), "score", predicted.alias("predicted")
    )


def training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training split of the labels. A quarter are held out for evaluation."""
    return read_table(spark, data_dir, "labels").filter(~_is_holdout())


def packed_document_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document chunk's position in the packed 1,024-token sequences and a checksum of its token ids."""
    chunks = packing.pack_examples(
        read_table(spark, data_dir, "documents"), resolve_tokenizer_path()
    )
    checksum = F.crc32("token_ids").alias("ids_crc32")
    return chunks.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "loss_tokens",
    )


def resolve_tokenizer_path(tokenizer_dir: str | None = None) -> str:
    """Return the path of the production tokenizer in `tokenizer_dir`, which defaults to $TOKENIZER_DIR."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def repeats_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate passages of 35+ words and return per-document word counts and a hash of the remaining words."""
    deduplicated = substrings.remove_duplicate_substrings(
        read_table(spark, data_dir, "documents")
    )
    remaining_text = F.concat_ws(" ", split_words("text"))
    return deduplicated.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(remaining_text, 256).alias("kept_sha256"),
    )


REPEATS_REMOVED_SQL = r"""
WITH texts AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words FROM documents
), places AS (
    SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place, len(words) AS n_words FROM texts
), windows AS (
    SELECT *, string_agg(word, ' ') OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 34 FOLLOWING) AS passage
    FROM places
), starts AS (
    SELECT *, place + 35 <= n_words AND count(*) OVER (PARTITION BY passage) > 1 AS is_repeat FROM windows
), covered AS (
    SELECT doc_id, place, word, bool_or(is_repeat) OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN 34 PRECEDING AND CURRENT ROW) AS removed
    FROM starts
)
SELECT doc_id, count(word) AS n_words, count(word) FILTER (removed) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), '')) AS kept_sha256
FROM documents LEFT JOIN covered USING (doc_id)
GROUP BY doc_id
"""


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans as `kind:start:end`, with counts and a hash of the base spans."""
    docs = read_table(spark, data_dir, "documents")
    base_spans = F.filter("spans", lambda span: span["base"])

    def count_base_spans(kind: str) -> Column:
        return (
            F.size(F.filter(base_spans, lambda span: span["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
            ),
            ",",
        )

    return pii.find_pii(docs, pii.train(docs)).select(
        "doc_id",
        *map(count_base_spans, BASE_KINDS),
        F.sha2(format_spans(base_spans), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page, without navigation, ads and other boilerplate."""
    return html_extraction.extract_main_text(read_table(spark, data_dir, "pages"))


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex fingerprint and the smallest id in its connected component of near duplicates."""
    groups = simhash.near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups.withColumn("fingerprint", F.format_string("%016x", "fingerprint"))


def _is_holdout() -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % 4 == 2
