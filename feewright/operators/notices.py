"""Build finance office notices listing the amount due to each payee. This module does not send mail."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feewright.conventions import (
    NOTICE_CLOSING,
    NOTICE_FILE,
    NOTICE_LINE,
    NOTICE_OPENING,
)
from feewright.functions.money import sum_amount
from feewright.operators.ordering import ordered_concat_aggs, build_skew_splitter
from feewright.operators.statements import compute_amounts_due, has_line_keys
from feewright.storage.workspace import pin


def format_payee_line() -> Column:
    return F.format_string(NOTICE_LINE, "payee", F.col("amount_due").cast("string"))


def build_notice_lines(payees: DataFrame, notices: DataFrame) -> DataFrame:
    """Build the numbered lines of each notice: the opening, one line per payee, and the closing.

    `notices` has one row per notice, with a `payees` count and any key columns. The `payees` DataFrame has
    the same key columns, plus `payee_no`, `payee` and `amount_due`.
    """
    keys = [name for name in notices.columns if name != "payees"]
    num_opening_lines = len(NOTICE_OPENING)
    template = F.posexplode(F.lit([*NOTICE_OPENING, *NOTICE_CLOSING])).alias(
        "place", "line_text"
    )
    template_lines = notices.select("*", template).selectExpr(
        *keys,
        f"place + 1 + IF(place < {num_opening_lines}, 0, payees) AS line_no",
        "line_text",
    )
    body = payees.select(
        *keys,
        (F.col("payee_no") + num_opening_lines).alias("line_no"),
        format_payee_line().alias("line_text"),
    )
    return template_lines.unionByName(body)


def build_notice_chunks(lines: DataFrame) -> DataFrame:
    """Convert `build_notice_lines` output to chunks of a UTF-8 file, so no task holds the file as a single value."""
    chunk_columns = {
        "file_name": F.lit(NOTICE_FILE),
        "part": F.lit(0).cast("long"),
        "chunk_no": F.col("line_no"),
        "content": F.concat(
            F.when(F.col("line_no") > 1, "\n").otherwise(""), "line_text"
        ).cast("binary"),
    }
    return lines.withColumns(chunk_columns).drop("line_no", "line_text")


def build_site_notices(visits: DataFrame) -> DataFrame:
    """Build one notice per site, listing its billed payees in order of first appearance."""
    totals = pin(compute_amounts_due(visits.filter(has_line_keys()), per=["site"]))
    entries = totals.withColumns({"body": format_payee_line(), "payees": F.lit(1)})
    splitter = build_skew_splitter(totals, ["site"], ["first_row_id"])
    body = ordered_concat_aggs("first_row_id", ["body"], "\n")["body"]
    notice = F.concat_ws(
        "\n", F.lit(list(NOTICE_OPENING)), body, F.lit(list(NOTICE_CLOSING))
    )
    return (
        splitter.condense(
            entries, lists=["body"], sums=["payees", "amount_due"], separator="\n"
        )
        .groupBy("site")
        .agg(
            F.sum("payees").alias("payees"),
            sum_amount("amount_due").alias("amount_due"),
            notice.alias("notice"),
        )
    )
