"""Write the documents for payees and finance offices: statements, notices, and archives containing both."""

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feewright.conventions import NOTICE_FILE
from feewright.functions.text import escape_file_name
from feewright.limits import Limits
from feewright.operators.notices import (
    build_notice_chunks,
    build_notice_lines,
    build_site_notices,
)
from feewright.operators.ordering import build_skew_splitter
from feewright.operators.paging import (
    align_footers,
    assign_single_run,
    is_large,
    sheet_rows,
    compute_statement_totals,
)
from feewright.operators.rendering import render_statements
from feewright.operators.statements import compute_payee_totals
from feewright.sinks.files import repartition_by_file, write_files
from feewright.storage.workspace import pin, materialize_to_parquet

# Approximate compressed size of a statement, used to plan archive volumes before rendering.
_ESTIMATED_BYTES = "3000 + 100 * payable_rows + text_bytes DIV 4"


def write_statements(
    visits: DataFrame, folder: str, run_date: dt.date, limits: Limits = Limits()
) -> DataFrame:
    """Write one workbook per payee for the payable `visits` to `folder`, and return the files written."""
    visits = materialize_to_parquet(assign_single_run(visits))
    totals, counts = compute_statement_totals(visits, limits)
    rows = sheet_rows(visits, totals, limits, any_large=counts["large"] > 0)
    return write_files(render_statements(rows, run_date, limits), folder)


def write_notice(visits: DataFrame, folder: str) -> DataFrame:
    """Write the payment notice for the payable `visits` to `folder`, and return its lines."""
    payees = pin(compute_payee_totals(visits))
    lines = build_notice_lines(payees, payees.agg(F.count("*").alias("payees")))
    write_files(repartition_by_file(build_notice_chunks(lines)), folder)
    return lines


def write_site_notices(visits: DataFrame, folder: str) -> DataFrame:
    """Write one notice per site to `folder`, and return the notices."""
    notices = pin(build_site_notices(visits))
    file_name = F.format_string(
        NOTICE_FILE.replace(".", "_%s."), escape_file_name(F.col("site"))
    )
    write_files(
        notices.select(file_name.alias("file_name"), F.col("notice").alias("content")),
        folder,
    )
    return notices


def build_archive_members(
    visits: DataFrame,
    archives: DataFrame,
    run_date: dt.date,
    limits: Limits = Limits(),
    aligned_footers: bool = False,
) -> DataFrame:
    """Build the archive members for each `run_id` in `archives`, in the format `sinks.archives` expects.

    Each archive contains the run's statements in order of first appearance, then the notice, which is included
    even if there are no payees. `visits` follows the `operators.paging` schema and is scanned several times.
    """
    totals, counts = compute_statement_totals(visits, limits)
    members = _assign_member_volumes(
        align_footers(totals, limits) if aligned_footers else totals,
        counts["statements"],
        limits,
    )
    position_cols = ["member_no", "volume"]
    rows = sheet_rows(
        visits, members, limits, position_cols, any_large=counts["large"] > 0
    )
    statements = render_statements(rows, run_date, limits, position_cols)

    run_stats = members.groupBy("run_id").agg(
        F.count("*").alias("payees"), F.max("next_volume").alias("volume")
    )
    notices = archives.join(run_stats, "run_id", "left").fillna(0, ["payees", "volume"])
    notices = notices.selectExpr(
        "run_id", "payees", "volume", "payees + 1 AS member_no"
    )
    payees = members.selectExpr(
        "run_id", "member_no AS payee_no", "payee", "amount_due"
    ).join(notices, "run_id")
    return statements.unionByName(
        build_notice_chunks(build_notice_lines(payees, notices))
    )


def _assign_member_volumes(
    totals: DataFrame, statement_count: int, limits: Limits
) -> DataFrame:
    """Add each statement's `member_no`, `volume` and `next_volume`, the volume in which the next member starts."""
    volume_bytes = limits.volume_bytes
    # A large statement is the last in its volume, so that any additional parts can follow it directly.
    weighted = totals.withColumn(
        "weight",
        F.greatest(F.expr(_ESTIMATED_BYTES), F.when(is_large(limits), volume_bytes)),
    )
    splitter = build_skew_splitter(
        totals, ["run_id"], ["first_row_id"], size=statement_count
    )
    with_offsets = splitter.running_totals(
        weighted, member_no=F.lit(1), end=F.col("weight")
    )
    volume_exprs = [
        f"(end - weight) DIV {volume_bytes} AS volume",
        f"end DIV {volume_bytes} AS next_volume",
    ]
    return pin(with_offsets.selectExpr(*totals.columns, "member_no", *volume_exprs))
