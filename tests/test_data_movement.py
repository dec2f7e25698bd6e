"""Check that unchanged rows are not shuffled, even when the change set is too large to broadcast."""

import datetime as dt
import random
from contextlib import contextmanager
from pathlib import Path

import pytest

from feewright.plans.ledger_upkeep import EditedLedger
from feewright.plans.payment_book import PaymentBook
from feewright.queries import upkeep
from feewright.session import session_settings
from feewright.sources.tables import read_edits, read_ledger
from feewright.storage import sieve
from tests.support.compare import assert_matches_sql, assert_rows_equal, load_query_sql
from tests.support.tables import (
    RUN_DATE,
    make_edit,
    create_df,
    make_visit,
    write_tables,
)

ROWS, NAME_CHARS = 10_000, 1_200


@pytest.fixture(scope="module")
def wide_data(tmp_path_factory):
    """Write a ledger with random, incompressible names. One row in eight is payable; edits make another eighth payable."""
    rng = random.Random(5)
    names = [rng.randbytes(NAME_CHARS // 2).hex() for _ in range(ROWS)]
    ledger = [
        make_visit(n, payee=name, sent="SIM" if n % 8 else "NAO")
        for n, name in enumerate(names)
    ]
    edits = [make_edit(n, n, 3, payee=names[n]) for n in range(1, ROWS, 8)]
    return write_tables(
        tmp_path_factory.mktemp("wide"), visit_ledger=ledger, ledger_edits=edits
    )


@contextmanager
def shuffling_at_most(spark, share, of_bytes=ROWS * NAME_CHARS):
    """Assert that the block shuffles fewer than `share * of_bytes` bytes. `of_bytes` defaults to the wide ledger's size."""
    local_dirs = list(
        spark._jvm.org.apache.spark.SparkEnv.get()
        .blockManager()
        .diskBlockManager()
        .localDirsString()
    )

    def list_shuffle_files():
        return {
            file
            for local_dir in local_dirs
            for file in Path(local_dir).glob("*/shuffle_*.data")
        }

    existing_files = list_shuffle_files()
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield
    assert (
        sum(file.stat().st_size for file in list_shuffle_files() - existing_files)
        < share * of_bytes
    )


def test_monthly_runs_do_not_shuffle_settled_rows(spark, wide_data, tmp_path):
    book = PaymentBook(spark, str(tmp_path))
    next_run = dt.date(2023, 6, 1)
    book.add_rows(read_ledger(spark, wide_data))
    with shuffling_at_most(spark, 0.5):
        book.open_run(RUN_DATE)
        book.close_run(RUN_DATE)
        book.merge(read_edits(spark, wide_data))
        book.open_run(next_run)
        book.close_run(next_run)
    expected = [(n, {0: RUN_DATE, 1: next_run}.get(n % 8)) for n in range(ROWS)]
    assert sorted(book.read().select("row_id", "sent_on").collect()) == expected


def test_mark_visits_sent_does_not_shuffle_unchanged_rows(spark, wide_data):
    with shuffling_at_most(spark, 0.5):
        assert_matches_sql(
            upkeep.mark_visits_sent(spark, wide_data),
            load_query_sql("mark_visits_sent"),
            wide_data,
        )


def test_close_run_does_not_shuffle_ids_of_unchanged_rows(spark, tmp_path):
    book = PaymentBook(spark, str(tmp_path))
    row_count = 200_000
    flags = spark.range(row_count).selectExpr(
        "id AS row_id", "IF(id % 200 = 0, 'NAO', 'SIM') AS sent"
    )
    book.add_rows(
        flags.crossJoin(
            create_df(spark, "visit_ledger", [make_visit(0)])
            .drop(*flags.columns)
            .hint("broadcast")
        )
    )
    book.open_run(RUN_DATE)
    with shuffling_at_most(spark, 0.1, of_bytes=8 * row_count):
        book.close_run(RUN_DATE)
    assert_rows_equal(
        book.read().filter("sent_on IS NOT NULL").select("row_id"),
        [(n,) for n in range(0, row_count, 200)],
    )


def test_ledger_merge_does_not_shuffle_unchanged_rows(spark, wide_data):
    with shuffling_at_most(spark, 0.5):
        assert_matches_sql(
            upkeep.ledger_merge(spark, wide_data),
            load_query_sql("ledger_merge"),
            wide_data,
        )


def test_merged_ledger_read_does_not_shuffle_rows_despite_hash_collisions(
    spark, wide_data, tmp_path, monkeypatch
):
    monkeypatch.setattr(sieve, "SIEVE_BITS", 64)
    edited_ledger = EditedLedger(spark, str(tmp_path))
    edited_ledger.start(read_ledger(spark, wide_data))
    edited_ledger.merge(read_edits(spark, wide_data))
    with shuffling_at_most(spark, 0.01):
        assert_matches_sql(
            edited_ledger.read(), load_query_sql("ledger_merge"), wide_data
        )
