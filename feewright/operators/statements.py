"""Compute the contents of payee statements. Every function takes the output of `ledger.payable_visits`.

A visit with a null line key appears on the detail sheet, but is excluded from statement lines and is not paid.
The `per` argument, where present, lists additional grouping columns that identify a payment run.
"""

import datetime as dt
from collections.abc import Sequence
from string import ascii_uppercase

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F

from feewright.functions.flags import all_not_null
from feewright.functions.money import sum_amount, multiply_fee
from feewright.functions.text import statement_file_name
from feewright.operators.ordering import (
    SLICE,
    SkewSplitter,
    ordered_concat_aggs,
    build_skew_splitter,
    build_skew_splitters,
    build_noop_splitter,
)
from feewright.schema import LINE_KEYS, LINE_ORDER
from feewright.storage.workspace import pin, materialize_to_parquet

# Maps each visit column that is concatenated per line to its output column.
LISTS = {"visit_label": "visits", "participant_id": "participants"}
LINE_MEASURES = ("quantity", "total", *LISTS.values())
# Sorting this many visits takes a few tens of MB.
VISITS_PER_TASK = 100_000


def has_line_keys() -> Column:
    return all_not_null(*LINE_KEYS)


def build_statement_lines(
    visits: DataFrame,
    per: Sequence[str] = (),
    bounded: bool = False,
    max_tasks: int | None = None,
) -> DataFrame:
    """Return one row per statement line with its quantity, total, and visits and participants in ledger order.

    Set `bounded` to skip skew detection when every line is known to fit in a single task.

    With `max_tasks`, skew detection also counts the visits, which are repartitioned into at most that many small
    partitions before list aggregation. Otherwise each scan task sorts its entire input.
    """
    billed = visits.filter(has_line_keys())
    keys = [*per, *LINE_KEYS]
    if max_tasks is None:
        line_splitter = (
            build_noop_splitter(keys, ["row_id"])
            if bounded
            else build_skew_splitter(billed, keys, ["row_id"])
        )
        return _aggregate_line_entries(_build_line_entries(billed, line_splitter), keys)
    observation = Observation()
    observed = billed.observe(observation, F.count("*").alias("visits"))
    # Co-locate lines by payee and site, unless the group is skewed, so that the names compress well.
    site_grouping = ([*per, "payee", "site"], LINE_ORDER[1:])
    line_splitter, site_splitter = build_skew_splitters(
        observed, [(keys, ["row_id"]), site_grouping]
    )
    num_partitions = min(observation.get["visits"] // VISITS_PER_TASK + 1, max_tasks)
    entries = site_splitter.cut(_build_line_entries(billed, line_splitter)).repartition(
        num_partitions, *site_splitter.keys
    )
    return _aggregate_line_entries(
        entries, [*site_splitter.keys, *site_splitter.order]
    ).select(*keys, *LINE_MEASURES)


def build_numbered_statement_lines(visits: DataFrame) -> DataFrame:
    """Like `build_statement_lines`, plus `line_no`, the position on the statement. Both steps share one shuffle."""
    billed = visits.filter(has_line_keys())
    line_splitter, payee_splitter = build_skew_splitters(
        billed, [(LINE_KEYS, ["row_id"]), (["payee"], LINE_ORDER)]
    )
    lines = _aggregate_line_entries(
        payee_splitter.spread(_build_line_entries(billed, line_splitter)),
        [*payee_splitter.keys, *LINE_ORDER],
    )
    return payee_splitter.number(lines, "line_no").select(
        *LINE_KEYS, "line_no", *LINE_MEASURES
    )


def statement_detail(visits: DataFrame) -> DataFrame:
    """Add `detail_no`, the visit's position on its statement, and `line_no`, the line it is billed on, if any."""
    visits = visits.filter(F.isnotnull("payee"))
    row_splitter, line_splitter = build_skew_splitters(
        visits, [(["payee"], ["row_id"]), (["payee"], LINE_ORDER)]
    )
    # Non-skewed payees get both numbers from one shuffle. Skewed payees are numbered per slice below.
    payee_window = Window.partitionBy("payee")
    line_no = F.dense_rank().over(payee_window.orderBy(~has_line_keys(), *LINE_ORDER))
    detail = visits.filter(~row_splitter.is_hot).select(
        "*",
        F.row_number()
        .over(payee_window.orderBy("row_id"))
        .cast("long")
        .alias("detail_no"),
        F.when(has_line_keys(), line_no).cast("long").alias("line_no"),
    )
    if not row_splitter.has_hot_groups:
        return detail
    skewed = materialize_to_parquet(visits.filter(row_splitter.is_hot))
    lines = line_splitter.number(
        materialize_to_parquet(
            skewed.filter(has_line_keys()).select(*LINE_KEYS).distinct()
        ),
        "line_no",
    ).drop(SLICE)
    skewed_detail = (
        row_splitter.number(skewed, "detail_no")
        .drop(SLICE)
        .join(lines, list(LINE_KEYS), "left")
    )
    return detail.unionByName(skewed_detail)


def compute_amounts_due(
    visits: DataFrame, per: Sequence[str] = (), **extra_aggs: Column
) -> DataFrame:
    """Return each payee's first payable row ID, row counts, amount due and any `extra_aggs`."""
    return (
        visits.filter(F.isnotnull("payee"))
        .groupBy(*per, "payee")
        .agg(
            F.min("row_id").alias("first_row_id"),
            F.count("*").alias("payable_rows"),
            F.count_if(has_line_keys()).alias("billed_rows"),
            sum_amount(where=has_line_keys()).alias("amount_due"),
            *(agg_expr.alias(name) for name, agg_expr in extra_aggs.items()),
        )
    )


def compute_payee_totals(visits: DataFrame) -> DataFrame:
    """Like `compute_amounts_due`, plus `payee_no`, which numbers payees in order of first appearance."""
    totals = pin(compute_amounts_due(visits))
    numbered = build_skew_splitter(totals, [], ["first_row_id"]).number(
        totals, "payee_no"
    )
    return numbered.select(
        "payee", "payee_no", "first_row_id", "payable_rows", "billed_rows", "amount_due"
    )


def build_summary_layout(visits: DataFrame) -> DataFrame:
    """Return the rows of each summary sheet: statement lines from sheet row 2, then a footer with the total.

    `original_row` is the position in the legacy layout, which offsets every footer by the run's total row count.
    """
    line_counts = pin(visits.groupBy(*LINE_KEYS).agg(F.count("*").alias("quantity")))
    priced = line_counts.filter(F.isnotnull("payee")).withColumn(
        "total", multiply_fee("fee", "quantity")
    )
    lines = priced.filter(has_line_keys()).withColumn("is_footer", F.lit(False))
    footers = priced.groupBy("payee").agg(
        sum_amount("total", where=has_line_keys()).alias("total"),
        F.lit(True).alias("is_footer"),
    )
    splitter = build_skew_splitter(lines, ["payee"], ["is_footer", *LINE_ORDER])
    rows = splitter.number(
        lines.unionByName(footers, allowMissingColumns=True), "line_no"
    )
    run_row_count = line_counts.agg(F.sum("quantity")).scalar()
    is_footer = F.col("is_footer")
    sheet_row = F.col("line_no") + 1
    return rows.select(
        "payee",
        sheet_row.alias("sheet_row"),
        F.when(is_footer, "footer").otherwise("line").alias("row_kind"),
        F.when(is_footer, run_row_count + 2).otherwise(sheet_row).alias("original_row"),
        *LINE_ORDER,
        "quantity",
        "total",
    )


def compute_merged_cells(visits: DataFrame) -> DataFrame:
    """Return the summary sheet ranges to merge: consecutive lines that match on a column and all preceding columns."""
    billed = visits.filter(has_line_keys()).select(*LINE_KEYS)
    lines = build_skew_splitter(billed, ["payee"], LINE_ORDER).number(
        billed.distinct(), "line_no"
    )
    # Lines are sorted by key, so each range is a group with the same key prefix. The fee is unique within its prefix.
    merge_cols = LINE_KEYS[:-1]
    key_prefixes = [merge_cols[:length] for length in range(1, len(merge_cols) + 1)]
    column_no = (len(merge_cols) - F.bit_count(F.grouping_id())).cast("int")
    ranges = lines.groupingSets(key_prefixes, *merge_cols).agg(
        column_no.alias("column_no"),
        (F.min("line_no") + 1).alias("first_row"),
        (F.max("line_no") + 1).alias("last_row"),
    )
    return ranges.filter("last_row > first_row").select(
        "payee",
        F.substr(F.lit(ascii_uppercase), "column_no", F.lit(1)).alias("sheet_column"),
        "first_row",
        "last_row",
        F.elt("column_no", *merge_cols).alias("cell_text"),
    )


def build_file_names(visits: DataFrame, run_date: dt.date) -> DataFrame:
    """Return each statement's file name, flagging names that collide on a case-insensitive file system."""
    payees = visits.filter(F.isnotnull("payee")).select("payee").distinct()
    file_names = payees.withColumn(
        "file_name", statement_file_name(F.col("payee"), run_date)
    )
    return file_names.withColumn(
        "case_clash", F.count("*").over(Window.partitionBy(F.lower("file_name"))) > 1
    )


def _build_line_entries(billed: DataFrame, line_splitter: SkewSplitter) -> DataFrame:
    entries = billed.withColumnsRenamed(LISTS).withColumn("quantity", F.lit(1))
    return line_splitter.condense(
        entries, lists=list(LISTS.values()), sums=["quantity"]
    )


def _aggregate_line_entries(entries: DataFrame, keys: Sequence[str]) -> DataFrame:
    concat_aggs = ordered_concat_aggs("row_id", list(LISTS.values()))
    return entries.groupBy(*keys).agg(
        F.sum("quantity").alias("quantity"),
        multiply_fee("fee", F.sum("quantity")).alias("total"),
        *(agg_expr.alias(name) for name, agg_expr in concat_aggs.items()),
    )
