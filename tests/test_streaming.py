"""Tests that a stream restarted after failing mid-batch produces the same result as an uninterrupted run."""

import datetime as dt
import itertools
import re
from pathlib import Path
from unittest import mock

import pyarrow.parquet as pq
import pytest

from feewright.schema import VISIT_KEY_COLUMNS
from feewright.session import session_settings
from feewright.sources.tables import read_ledger, read_registry, table_schema
from feewright.streaming import amounts, intake
from feewright.streaming.job import ROW_IDS_PER_RANGE, replay_as_stream
from feewright.streaming.uploads import UploadRuns
from tests.support.compare import (
    assert_matches_sql,
    assert_rows_equal,
    get_query_plan,
    load_query_sql,
)
from tests.support.faults import stopped_before_commit
from tests.support.tables import (
    EDGE_CASE_TEXTS,
    RUN_DATE,
    create_arrow_table,
    make_edit,
    create_df,
    read_table_rows,
    make_visit,
    write_tables,
)
from tests.support.workbooks import build_ledger_workbook, make_upload


class Inbox:
    """A streaming source directory where tests write Parquet files for one table."""

    def __init__(self, spark, parent_dir, table):
        self.table = table
        self.folder = Path(parent_dir, table)
        self.folder.mkdir()
        self.stream = spark.readStream.schema(table_schema(table)).parquet(
            str(self.folder)
        )

    def deliver(self, rows):
        pq.write_table(
            create_arrow_table(self.table, rows),
            self.folder / f"{len(list(self.folder.iterdir()))}.parquet",
        )


@pytest.fixture(autouse=True)
def few_state_partitions(spark):
    with session_settings(spark, {"spark.sql.shuffle.partitions": "2"}):
        yield


def stop_before_checkpoint(job, *streams):
    """Fail the job after a batch is written but before it is checkpointed, so a restart replays it."""

    def store_and_fail(batch_df, tag):
        type(job).store(job, batch_df, tag)
        raise OSError("stopped by the test")

    with mock.patch.object(job, "store", store_and_fail), pytest.raises(
        Exception, match="stopped by the test"
    ):
        job.catch_up(*streams)


@pytest.mark.parametrize(
    ("name", "job_type"),
    [
        ("stream_payee_totals", amounts.PayeeTotals),
        ("stream_statement_lines", amounts.StatementLines),
        ("stream_duplicate_alerts", intake.DuplicateAlerts),
        ("stream_weekly_intake", intake.WeeklyIntake),
        ("stream_entry_sessions", intake.EntrySessions),
    ],
)
def test_batch_replay_is_idempotent(spark, awkward_data, tmp_path, name, job_type):
    job_args = (
        [read_registry(spark, awkward_data)] if job_type is amounts.PayeeTotals else []
    )
    job = job_type(spark, str(tmp_path / "job"), *job_args)
    inbox = Inbox(spark, tmp_path, "visit_ledger")
    rows = read_table_rows(awkward_data, "visit_ledger")
    inbox.deliver(rows[1::2])
    job.catch_up(inbox.stream)
    inbox.deliver(rows[::2])
    stop_before_checkpoint(job, inbox.stream)
    assert_matches_sql(job.catch_up(inbox.stream), load_query_sql(name), awkward_data)


def test_alerts_use_partial_aggregation_and_narrow_shuffle_key(
    spark, awkward_data, tmp_path, capsys
):
    plan = get_query_plan(
        intake.DuplicateAlerts(spark, str(tmp_path)).transform(
            read_ledger(spark, awkward_data)
        ),
        capsys,
    )
    (shuffle_key,) = re.findall(r"Exchange hashpartitioning\((.*?)\)", plan)
    assert (
        shuffle_key.count("#") == 2 and "partial_count" in plan.partition("Exchange")[2]
    )


def test_alerts_avoid_key_collisions_and_preserve_original_text(spark, tmp_path):
    # Synthetic values that would collide in a concatenated key without escaping.
    key_columns = VISIT_KEY_COLUMNS[:-1]
    texts = [None, "", "|", "a|", "%", "%7C", "%25"]
    keys = [
        *itertools.product(texts, repeat=len(key_columns)),
        *([text] * len(key_columns) for text in EDGE_CASE_TEXTS),
    ]
    rows = [
        make_visit(n, **dict(zip(key_columns, key_values)))
        for n, key_values in enumerate(keys)
    ]
    rows += [make_visit(None), make_visit(-1, performed_on=None)]
    job = intake.DuplicateAlerts(spark, str(tmp_path / "job"))
    inbox = Inbox(spark, tmp_path, "visit_ledger")
    for batch in ([], rows, rows):
        inbox.deliver(batch)
        alerts_df = job.catch_up(inbox.stream)
    assert_matches_sql(
        alerts_df,
        load_query_sql("stream_duplicate_alerts"),
        write_tables(tmp_path, visit_ledger=rows * 2),
    )


def test_alerts_resume_from_column_keyed_state(spark, awkward_data, tmp_path):
    job = intake.DuplicateAlerts(spark, str(tmp_path / "job"))
    inbox = Inbox(spark, tmp_path, "visit_ledger")
    rows = read_table_rows(awkward_data, "visit_ledger")
    inbox.deliver(rows[1::2])
    with mock.patch.object(job, "_state_is_keyed_by_columns", return_value=True):
        job.catch_up(inbox.stream)
    inbox.deliver(rows[::2])
    assert_matches_sql(
        job.catch_up(inbox.stream),
        load_query_sql("stream_duplicate_alerts"),
        awkward_data,
    )


def test_edits_apply_exactly_once_after_failure_between_table_commits(
    spark, awkward_data, tmp_path
):
    job = amounts.IncrementalPayeeTotals(spark, str(tmp_path / "job"))
    inbox = Inbox(spark, tmp_path, "ledger_edits")
    edits = read_table_rows(awkward_data, "ledger_edits")
    job.begin_with(read_ledger(spark, awkward_data))
    inbox.deliver(edits[1::2])
    with stopped_before_commit("shares"):
        job.catch_up(inbox.stream)
    job.begin_with(read_ledger(spark, awkward_data))
    inbox.deliver(edits[::2])
    assert_matches_sql(
        job.catch_up(inbox.stream), load_query_sql("stream_ledger_edits"), awkward_data
    )


def test_confirmation_delays_handle_out_of_order_events(spark, awkward_data, tmp_path):
    job = intake.ConfirmationDelays(spark, str(tmp_path / "job"))
    inboxes = [
        Inbox(spark, tmp_path, table) for table in ("visit_ledger", "ledger_edits")
    ]
    streams = [inbox.stream for inbox in inboxes]
    for inbox in inboxes:
        inbox.deliver(read_table_rows(awkward_data, inbox.table)[::2])
    with stopped_before_commit("waits"):
        job.catch_up(*streams)
    for inbox in inboxes:
        inbox.deliver(read_table_rows(awkward_data, inbox.table)[1::2])
    assert_matches_sql(
        job.catch_up(*streams),
        load_query_sql("stream_confirmation_delay"),
        awkward_data,
    )


def test_late_row_merges_two_sessions(spark, tmp_path):
    def make_time(hour, minute, second=0):
        return dt.datetime(2023, 3, 2, hour, minute, second)

    job = intake.EntrySessions(spark, str(tmp_path / "job"))
    inbox = Inbox(spark, tmp_path, "visit_ledger")
    inbox.deliver(
        [
            make_visit(n, entered_at=time)
            for n, time in enumerate(
                [make_time(9, 0), make_time(10, 0), make_time(10, 30, 1)]
            )
        ]
    )
    assert job.catch_up(inbox.stream).count() == 3
    inbox.deliver(
        [
            make_visit(3, entered_at=make_time(9, 30)),
            make_visit(4, entered_at=make_time(8, 59)),
        ]
    )
    sessions_df = job.catch_up(inbox.stream).select(
        "first_entry", "last_entry", "row_count"
    )
    assert_rows_equal(
        sessions_df,
        [
            (make_time(8, 59), make_time(10, 0), 4),
            (make_time(10, 30, 1), make_time(10, 30, 1), 1),
        ],
    )


@pytest.mark.parametrize(
    ("job_type", "tables", "one_for_each_batch"),
    [
        (amounts.StatementLines, ["visit_ledger"], "sum(quantity)"),
        (amounts.IncrementalPayeeTotals, ["ledger_edits"], "sum(payable_rows)"),
        (intake.EntrySessions, ["visit_ledger"], "sum(unconfirmed_rows)"),
        (intake.ConfirmationDelays, ["visit_ledger", "ledger_edits"], "count(*)"),
    ],
)
def test_batches_neither_read_nor_rewrite_untouched_partitions(
    spark, tmp_path, job_type, tables, one_for_each_batch
):
    def store_batch(batch_id, month):
        timestamp = dt.datetime(2023, month, 10 + batch_id)
        row_id = month * ROW_IDS_PER_RANGE + 2 * batch_id
        time_fields = {"performed_on": timestamp.date(), "entered_at": timestamp}
        rows = {
            "visit_ledger": [
                make_visit(row_id, **time_fields),
                make_visit(row_id + 1, confirmed="NAO", **time_fields),
            ],
            "ledger_edits": [make_edit(batch_id, row_id + 1, 1)],
        }
        job.store(
            job.transform(*(create_df(spark, table, rows[table]) for table in tables)),
            f"batch-{batch_id}",
        )

    job = job_type(spark, str(tmp_path))
    if job_type is amounts.IncrementalPayeeTotals:
        job.begin_with(create_df(spark, "visit_ledger", []))
    store_batch(0, month=1)
    january_files = {
        file: file.read_bytes()
        for file in tmp_path.glob("*/rows-*/partition_no=*/*.parquet")
    }
    # Corrupt the January partition files so that any batch that reads them fails.
    for file in january_files:
        file.write_bytes(b"made unreadable by the test")
    for batch_id in range(1, 14):
        store_batch(batch_id, month=3)
    for file, content in january_files.items():
        file.write_bytes(content)
    assert january_files and {path.parent.name for path in january_files} < {
        path.name for path in tmp_path.glob("*/rows-*/*=*")
    }
    assert job.read().selectExpr(one_for_each_batch).first()[0] == 14


def test_each_upload_is_processed_exactly_once(spark, tmp_path):
    job = UploadRuns(spark, str(tmp_path / "job"), RUN_DATE)
    inbox = Inbox(spark, tmp_path, "ledger_workbooks")
    first_upload, second_upload = (
        make_upload(n, build_ledger_workbook([make_visit(0)])) for n in (1, 3)
    )
    inbox.deliver([first_upload, make_upload(2, b"not a workbook")])
    with stopped_before_commit("run_log"):
        job.catch_up(inbox.stream)
    job.catch_up(inbox.stream)
    (archive,) = tmp_path.rglob("*.zip")
    original_content = archive.read_bytes()

    inbox.deliver([first_upload, second_upload])
    run_log_df = job.catch_up(inbox.stream)
    assert_rows_equal(
        run_log_df.select("workbook_id", "status"),
        [(1, "done"), (2, "unreadable"), (3, "done")],
    )
    assert sorted(file.name for file in tmp_path.rglob("*.zip")) == [
        "upload_1.zip",
        "upload_3.zip",
    ]
    assert archive.read_bytes() == original_content


@pytest.mark.parametrize("files", [1, 6])
def test_replay_delivers_all_rows_in_multiple_batches(spark, tmp_path, files):
    spark.range(0, 100, 1, files).write.parquet(str(tmp_path / "table"))
    batch_sizes = []
    writer = replay_as_stream(
        spark, str(tmp_path / "table"), "id long"
    ).writeStream.trigger(availableNow=True)
    writer = writer.foreachBatch(
        lambda batch_df, _: batch_sizes.append(batch_df.count())
    )
    writer.start(checkpointLocation=str(tmp_path / "checkpoint")).awaitTermination()
    assert (len(batch_sizes), sum(batch_sizes)) == (3, 100)
