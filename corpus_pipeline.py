"""Pipeline that converts raw documents into packed training sequences.

The stages filter toxic documents, keep one document per near-duplicate group, remove benchmark contamination, replace
PII with tags, and then tokenise and pack the result. Each stage is materialised to Parquet and read by the next, so
losing an executor only requires recomputing part of one stage.

Each stage handles nulls, empty tables and duplicate rows as its operator does. Extra columns pass through to packing.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feewright.llm import decontamination, packing, pii, simhash, toxicity
from feewright.llm.queries import resolve_tokenizer_path, training_labels
from feewright.llm.tables import read_table
from feewright.storage.workspace import materialize_to_parquet


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return toxicity.drop_toxic(
        docs, toxicity.train_from_labels(docs, training_labels(spark, sf_dir))
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return decontamination.drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark")
    )


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    return pii.redact_pii(docs, pii.train(docs)).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return packing.pack_examples(docs, resolve_tokenizer_path())


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("pii", redact_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir` and return the packed segments with their token ids."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize_to_parquet(stage(spark, docs, sf_dir))
    return docs
