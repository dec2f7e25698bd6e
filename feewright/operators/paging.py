"""Build the sheet rows for statement workbooks and assign each row to a workbook.

Nearly every statement fits in one workbook. A statement that exceeds the `Limits` is split into *parts*, one
workbook each, so even a payee with a third of the ledger is written in parallel by many tasks.

Input visits come from `ledger.payable_visits` and need two additional columns: `run_id`, which identifies
the payment run, and `shown_id`, the index displayed on the detail sheet.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feewright.conventions import LIST_SEPARATOR
from feewright.functions.money import multiply_fee
from feewright.limits import Limits
from feewright.operators.ordering import SLICE, ordered_concat_aggs, build_skew_splitter
from feewright.operators.statements import (
    LISTS,
    compute_amounts_due,
    has_line_keys,
    build_statement_lines,
)
from feewright.schema import LINE_KEYS, LINE_ORDER
from feewright.sinks.xlsx import DETAIL, SUMMARY
from feewright.storage.workspace import (
    prepare_skew_join_lookup,
    pin,
    checkpoint_with_metrics,
)

STATEMENT_KEYS = ["run_id", "payee"]
# Summary lines have a null row_id, so they sort before the footer (row_id 0). Detail rows sort by their own row_id.
SHEET_ORDER = ["row_id", *LINE_ORDER, "sequel"]
TEXT_COLUMNS = (
    "payee",
    "site",
    "study",
    "service_month",
    "service_type",
    *LISTS.values(),
)

_TYPICAL_ROW_BYTES = 128
# Characters that may need escaping in a sheet, and the maximum size in bytes of an escaped character.
_ESCAPED = r"[&<>\x00-\x1f\ufffe\uffff]|_x"
_ESCAPE_BYTES = 7


class LayoutError(ValueError):
    """Raised when the requested layout does not fit on a sheet."""


def assign_single_run(visits: DataFrame) -> DataFrame:
    """Add `run_id` and `shown_id` to the payable visits of a ledger that is paid in a single run."""
    return visits.selectExpr("*", "0L AS run_id", "row_id AS shown_id")


def compute_statement_totals(
    visits: DataFrame, limits: Limits
) -> tuple[DataFrame, dict[str, int]]:
    """Return the checkpointed amount and size of each statement, plus the `statements` and `large` counts.

    A null `footer_row` places the footer directly below the last line.
    """
    totals = compute_amounts_due(
        visits.withColumnsRenamed(LISTS),
        per=["run_id"],
        text_bytes=F.sum(_text_bytes()),
    )
    totals = totals.withColumn("footer_row", F.lit(None).cast("long"))
    return checkpoint_with_metrics(
        totals, statements=F.count("*"), large=F.count_if(is_large(limits))
    )


def align_footers(totals: DataFrame, limits: Limits) -> DataFrame:
    """Assign the same `footer_row` to all statements in a run, reserving one row above it per visit in the run."""
    runs = prepare_skew_join_lookup(
        totals.groupBy("run_id").agg((F.sum("payable_rows") + 2).alias("footer_row"))
    )
    if oversized_run := runs.filter(F.col("footer_row") > limits.sheet_rows).first():
        raise LayoutError(
            f"aligned footers need row {oversized_run.footer_row}, but a sheet ends at {limits.sheet_rows}"
        )
    return totals.drop("footer_row").join(runs, "run_id")


def is_large(limits: Limits) -> Column:
    """Return a predicate on `compute_statement_totals` rows for statements that may need multiple workbooks.

    This check uses upper bounds. The actual row count and text size determine whether a statement is split.
    """
    max_rows = F.col("payable_rows") + 1
    max_bytes = F.col("text_bytes") * _ESCAPE_BYTES
    return (max_rows > limits.data_rows) | (max_bytes > limits.sheet_text_bytes)


def sheet_rows(
    visits: DataFrame,
    totals: DataFrame,
    limits: Limits,
    keep: Sequence[str] = (),
    any_large: bool = True,
) -> DataFrame:
    """Return the summary lines, footers and detail rows of all statements, tagged with `sheet` and `part`.

    The `keep` columns of `totals` are passed through on the footer of a regular statement and on every row of
    a large one, which avoids a join with the rendered workbooks. Pass `any_large=False` if no statement `is_large`.
    """

    def build_footers(condition: Column) -> DataFrame:
        return totals.filter(condition).selectExpr(
            *STATEMENT_KEYS, *keep, "footer_row", "amount_due AS total", "0 AS row_id"
        )

    if not any_large:
        return _build_single_part_rows(visits, build_footers(F.lit(True)))
    large_totals = prepare_skew_join_lookup(
        totals.filter(is_large(limits)).select(*STATEMENT_KEYS, *keep)
    )
    single_part_rows = _build_single_part_rows(
        visits.join(large_totals, STATEMENT_KEYS, "left_anti"),
        build_footers(~is_large(limits)),
    )
    multipart_rows = _build_multipart_rows(
        pin(visits.join(large_totals, STATEMENT_KEYS, "left_semi")),
        build_footers(is_large(limits)),
        limits,
    )
    return single_part_rows.unionByName(
        multipart_rows.drop(*keep).join(large_totals, STATEMENT_KEYS)
    )


def _build_single_part_rows(visits: DataFrame, footers: DataFrame) -> DataFrame:
    lines = build_statement_lines(visits, per=["run_id"], bounded=True).withColumn(
        "sequel", F.lit(None).cast("int")
    )
    return _union_sheet_rows(lines, footers, visits).withColumn(
        "part", F.lit(0).cast("long")
    )


def _build_multipart_rows(
    visits: DataFrame, footers: DataFrame, limits: Limits
) -> DataFrame:
    rows = _union_sheet_rows(
        pin(_build_lines_with_continuations(visits)), footers, visits
    ).withColumn("bytes", _text_bytes())
    splitter = build_skew_splitter(
        rows,
        [*STATEMENT_KEYS, "sheet"],
        SHEET_ORDER,
        weight=F.col("bytes") / _TYPICAL_ROW_BYTES + 1,
    )
    cumulative = splitter.running_totals(
        rows, rows_so_far=F.isnull("sequel").cast("int"), bytes_so_far=F.col("bytes")
    )
    max_rows = min(limits.part_rows, limits.data_rows)
    max_bytes = min(limits.part_text_bytes, limits.sheet_text_bytes)
    # Both terms are non-decreasing, so a new part starts whenever either limit is reached.
    part = F.expr(
        f"(rows_so_far - 1) DIV {max_rows} + (bytes_so_far - bytes) DIV {max_bytes}"
    )
    cumulative = cumulative.join(_flag_overflows(rows, limits), STATEMENT_KEYS, "left")
    rows_with_part = cumulative.withColumn(
        "part", F.when(F.col("overflows"), part).otherwise(0)
    )
    return rows_with_part.drop(
        SLICE, "bytes", "rows_so_far", "bytes_so_far", "overflows"
    )


def _flag_overflows(rows: DataFrame, limits: Limits) -> DataFrame:
    """Return an `overflows` flag per statement, true if the actual size of any sheet exceeds the limits."""
    escape_count = F.regexp_count(F.concat_ws("", *TEXT_COLUMNS), F.lit(_ESCAPED)).cast(
        "long"
    )
    exceeds_row_limit = F.count_if(F.isnull("sequel")) > limits.data_rows
    exceeds_byte_limit = (
        F.sum(F.col("bytes") + escape_count * (_ESCAPE_BYTES - 1))
        > limits.sheet_text_bytes
    )
    sheets = rows.groupBy(*STATEMENT_KEYS, "sheet").agg(
        (exceeds_row_limit | exceeds_byte_limit).alias("overflows")
    )
    return prepare_skew_join_lookup(
        sheets.groupBy(STATEMENT_KEYS).agg(F.bool_or("overflows").alias("overflows"))
    )


def _union_sheet_rows(
    lines: DataFrame, footers: DataFrame, visits: DataFrame
) -> DataFrame:
    summary = lines.unionByName(footers, allowMissingColumns=True).withColumn(
        "sheet", F.lit(SUMMARY)
    )
    detail = visits.filter("payee IS NOT NULL").selectExpr(
        "run_id", "row_id", "shown_id", *LINE_KEYS, *LISTS, f"{DETAIL} AS sheet"
    )
    return summary.unionByName(
        detail.withColumnsRenamed(LISTS), allowMissingColumns=True
    )


def _build_lines_with_continuations(visits: DataFrame) -> DataFrame:
    """Build statement lines without materializing the full lists of a skewed line.

    A skewed line keeps the first slice of its lists. Each later slice becomes a continuation row, numbered by
    `sequel`, that takes no space on the summary sheet and only extends the lists on the overflow sheet.
    """
    keys = ["run_id", *LINE_KEYS]
    list_columns = list(LISTS.values())
    billed = visits.filter(has_line_keys()).withColumnsRenamed(LISTS)
    splitter = build_skew_splitter(billed, keys, ["row_id"])
    sliced = splitter.cut(billed)
    concat_aggs = ordered_concat_aggs("row_id", list_columns)
    partial_lines = sliced.groupBy(*keys, SLICE).agg(
        F.count("*").alias("quantity"),
        *(
            F.when(F.count(name) > 0, concat_aggs[name]).alias(name)
            for name in list_columns
        ),
    )
    # Small enough to broadcast: one row per hot key, and there are fewer hot keys than split points.
    hot_line_stats = (
        sliced.filter(splitter.is_hot)
        .groupBy(keys)
        .agg(
            F.count("*").alias("whole_quantity"),
            F.min(SLICE).alias("first_slice"),
            *(
                F.expr(
                    f"min({SLICE}) FILTER (WHERE {name} IS NOT NULL) AS first_with_{name}"
                )
                for name in list_columns
            ),
        )
    )
    lines = partial_lines.join(F.broadcast(hot_line_stats), keys, "left").selectExpr(
        *keys,
        "coalesce(whole_quantity, quantity) AS quantity",
        f"IF({SLICE} > first_slice, {SLICE}, NULL) AS sequel",
        *(
            f"coalesce(concat(IF({SLICE} > first_with_{name}, '{LIST_SEPARATOR}', ''), {name}), '') AS {name}"
            for name in list_columns
        ),
    )
    return lines.withColumn("total", multiply_fee("fee", "quantity"))


def _text_bytes() -> Column:
    lengths = " + ".join(f"coalesce(octet_length({name}), 0)" for name in TEXT_COLUMNS)
    return F.expr(f"{2 * len(LIST_SEPARATOR)}L + {lengths}")
