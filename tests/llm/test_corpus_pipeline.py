"""Tests for the corpus pipeline. The documents, placeholder toxic words and email address are synthetic."""

from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

import corpus_pipeline
from feewright.llm.queries import resolve_tokenizer_path
from feewright.llm.tables import SCHEMAS
from feewright.llm.tokenizing import TOKEN_ID_DTYPE
from feewright.sources.tables import table_path
from feewright.storage.workspace import materialize_to_parquet
from tests.llm.support import create_df, make_edge_case_rows, generate_text


def write_tables(spark, folder, **rows):
    for name in ("documents", "labels", "benchmark"):
        spark.createDataFrame(rows.get(name, []), SCHEMAS[name]).coalesce(
            2
        ).write.parquet(table_path(folder, name))
    return str(folder)


def test_applies_every_stage_and_preserves_clean_documents(spark, tmp_path):
    benchmark_text = generate_text("item", 40)
    clean_texts = {n: generate_text(n, 30 + 5 * n) for n in range(140)}
    texts = clean_texts | {
        n: f"{generate_text(n, 50)} zorvex quaxil" for n in range(200, 220)
    }
    texts |= {
        300: clean_texts[7].replace(" ", "\n"),
        301: f"{generate_text(301, 60)} {benchmark_text}",
        302: "mail a.b@example.com now",
    }
    data_dir = write_tables(
        spark,
        tmp_path,
        documents=[(n, text, "en", "test", len(text)) for n, text in texts.items()],
        labels=[(n, 1, int(200 <= n < 220)) for n in texts if n % 3],
        benchmark=[(1, benchmark_text)],
    )
    tokens_by_doc = defaultdict(list)
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path())
    for chunk in corpus_pipeline.run(spark, data_dir).orderBy("start").collect():
        tokens_by_doc[chunk.doc_id] += np.frombuffer(
            chunk.token_ids, TOKEN_ID_DTYPE
        ).tolist()
    assert {
        n: tokenizer.decode(token_ids[:-1]) for n, token_ids in tokens_by_doc.items()
    } == clean_texts | {302: "mail [EMAIL] now"}


def test_stages_handle_edge_case_rows_and_preserve_extra_columns(spark, tmp_path):
    data_dir = write_tables(
        spark, tmp_path, labels=[(None, None, None)], benchmark=[(None, None)]
    )
    docs = create_df(spark, make_edge_case_rows(), SCHEMAS["documents"])
    expected_dtypes = docs.dtypes
    for _, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == expected_dtypes
        docs = materialize_to_parquet(stage(spark, docs, data_dir))
    # Deduplication keeps one of the four null or blank texts and one of the two identical rows.
    assert docs.filter("start = 0").count() == len(make_edge_case_rows()) - 4


def test_empty_tables_produce_no_sequences(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_tables(spark, tmp_path)).collect() == []
