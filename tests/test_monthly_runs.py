"""Check that a backfill builds statement lines in small tasks without changing the results."""

from unittest import mock

import pytest
from pyspark.sql import functions as F

from feewright.operators import statements
from feewright.operators.ledger import payable_visits
from feewright.operators.ordering import SLICE_ROWS_SETTING
from feewright.plans.ledger_upkeep import MonthlyRuns
from feewright.session import session_settings, get_max_shuffle_partitions
from feewright.sources.tables import read_ledger
from tests.support.compare import assert_rows_equal, get_query_plan
from tests.support.tables import create_df, read_table_rows, make_visit


def test_backfill_sorts_once_after_shuffle(spark, awkward_data, tmp_path, capsys):
    runs = MonthlyRuns(spark, str(tmp_path))
    plans = []
    with mock.patch.object(
        runs.lines,
        "write",
        lambda lines, **_: plans.append(get_query_plan(lines, capsys)),
    ):
        runs.backfill(read_ledger(spark, awkward_data))
    after_shuffle, before_shuffle = plans[0].split("Exchange")
    assert "Aggregate" not in before_shuffle and "Sort" not in before_shuffle
    assert (
        after_shuffle.count("Sort [") == 1
        and "ObjectHashAggregate" not in after_shuffle
    )


@pytest.mark.parametrize(("visits", "tasks"), [(250, 3), (950, 10), (2000, 12)])
def test_task_count_scales_with_visits_for_single_payee_and_site(
    spark, tiny_slices, monkeypatch, visits, tasks
):
    monkeypatch.setattr(statements, "VISITS_PER_TASK", 100)
    ledger = create_df(
        spark, "visit_ledger", [make_visit(n, study=f"EST-{n}") for n in range(visits)]
    )
    lines = statements.build_statement_lines(payable_visits(ledger), max_tasks=12)
    partition_sizes = [
        row["count"] for row in lines.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert (len(partition_sizes), sum(partition_sizes)) == (tasks, visits) and max(
        partition_sizes
    ) < 2.5 * visits / tasks


@pytest.mark.parametrize(("partitions", "widest"), [(8, 200), (3000, 3000)])
def test_max_shuffle_partitions_exceeds_bypass_threshold_only_if_configured(
    spark, partitions, widest
):
    with session_settings(spark, {"spark.sql.shuffle.partitions": str(partitions)}):
        assert get_max_shuffle_partitions(spark) == widest


@pytest.mark.parametrize("slice_rows", ["8", "50000"])
def test_repartitioning_does_not_change_statement_lines(
    spark, awkward_data, monkeypatch, slice_rows
):
    monkeypatch.setattr(statements, "VISITS_PER_TASK", 100)
    rows = read_table_rows(awkward_data, "visit_ledger")
    ledger = create_df(
        spark,
        "visit_ledger",
        [*rows, *rows[::3], make_visit(None), make_visit(None, visit_label=None)],
    )
    visits = payable_visits(ledger).withColumn("run", F.col("row_id") % 2)
    with session_settings(spark, {SLICE_ROWS_SETTING: slice_rows}):
        repartitioned, baseline = (
            statements.build_statement_lines(visits, ["run"], max_tasks=tasks)
            for tasks in (5, None)
        )
    assert repartitioned.dtypes == baseline.dtypes
    assert_rows_equal(repartitioned, baseline.collect())


def test_empty_ledger_produces_no_runs(spark, empty_data, tmp_path):
    runs = MonthlyRuns(spark, str(tmp_path))
    runs.backfill(read_ledger(spark, empty_data))
    runs.backfill(create_df(spark, "visit_ledger", []))
    assert_rows_equal(runs.totals(), [])


def test_backfill_and_redo_are_noops_without_pending_runs(spark, tmp_path):
    runs = MonthlyRuns(spark, str(tmp_path))
    ledger = create_df(spark, "visit_ledger", [make_visit(1), make_visit(2)])
    runs.backfill(ledger)
    runs.backfill(ledger)
    runs.redo(ledger, [])
    assert_rows_equal(runs.totals().select("visit_count", "line_count"), [(2, 1)])
