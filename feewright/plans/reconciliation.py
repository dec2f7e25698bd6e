"""Reconcile a published archive with the current ledger before payments are sent.

Archive data comes only from the archive's files, which are never modified. Two tables are written to the output
folder: `differences` lists every visit added, removed or changed since publication, and `faults` lists every missing
or unreadable volume, statement or notice.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feewright.conventions import NOTICE_FILE
from feewright.functions.text import (
    strip_part_suffix,
    parse_part_index,
    parse_statement_payee,
)
from feewright.operators.ledger import payable_visits
from feewright.operators.statements import compute_amounts_due
from feewright.schema import AMOUNT, DETAIL_COLUMNS, LEDGER_COLUMNS, require_columns
from feewright.sources.archives import inspect_files
from feewright.sources.statements import read_details
from feewright.storage import filesystem
from feewright.storage.table import Table
from feewright.storage.workspace import prepare_skew_join_lookup, materialize_to_parquet

_CHANGE_TYPES = ("added", "removed", "changed")


def reconcile(
    archive_path: str,
    ledger: DataFrame,
    output_dir: str,
    require_confirmed: bool = True,
) -> DataFrame:
    """Return the amounts, visit change counts and `status` for each payee with a statement or a payable visit.

    The status is the first match among missing (no complete, readable statement), not_due (no payable visit),
    amount_differs (between footer, notice and ledger), detail_differs and agrees. If the notice is missing or
    unreadable, all notice amounts are null, so no payee gets the agrees status.
    """
    spark = ledger.sparkSession
    require_columns(ledger, LEDGER_COLUMNS)
    archive_path = filesystem.qualify_path(spark, archive_path)
    published = (
        spark.range(1, numPartitions=1)
        .toDF("run_id")
        .withColumn("location", F.lit(archive_path))
    )
    payee = F.when(
        F.col("file_name") != NOTICE_FILE,
        parse_statement_payee(strip_part_suffix(F.col("file_name"))),
    )
    files = materialize_to_parquet(
        inspect_files(published, notice_lines=True).withColumn("payee", payee)
    )
    statements = prepare_skew_join_lookup(_get_complete_statements(files))
    notice = files.filter(
        (F.col("file_name") == NOTICE_FILE) & F.isnull("noticed")
    ).first()
    notice_amounts = files.filter(
        F.isnotnull("noticed") & F.lit(notice is not None and notice.fault is None)
    )
    notice_amounts = notice_amounts.groupBy(F.col("noticed").alias("payee")).agg(
        F.sum("amount_due").alias("notice_amount")
    )

    errors = (
        files.filter("fault IS NOT NULL")
        .select("fault", "location", "file_name", "payee")
        .distinct()
    )
    missing_statements = notice_amounts.join(statements, "payee", "left_anti").join(
        errors, "payee", "left_anti"
    )
    for missing_file_errors in (
        missing_statements.selectExpr("'missing_statement' AS fault", "payee"),
        published.filter(F.lit(notice is None)).selectExpr(
            "'missing_notice' AS fault", "location"
        ),
    ):
        errors = errors.unionByName(missing_file_errors, allowMissingColumns=True)
    Table(spark, f"{output_dir}/faults").replace(errors)

    ledger_visits = materialize_to_parquet(
        payable_visits(ledger, require_confirmed).filter("payee IS NOT NULL")
    )
    differences = Table(spark, f"{output_dir}/differences")
    differences.replace(
        _diff_visits(
            read_details(files.join(statements, "payee", "left_semi")), ledger_visits
        )
    )
    change_counts = (
        F.count_if(F.col("change") == change).alias(f"rows_{change}")
        for change in _CHANGE_TYPES
    )
    comparison = (
        statements.join(compute_amounts_due(ledger_visits), "payee", "full")
        .join(notice_amounts, "payee", "left")
        .join(differences.read().groupBy("payee").agg(*change_counts), "payee", "left")
        .fillna(0, ["amount_due", *(f"rows_{change}" for change in _CHANGE_TYPES)])
    )
    return comparison.selectExpr(
        "payee",
        """CASE WHEN footer_amount IS NULL THEN 'missing'
                WHEN payable_rows IS NULL THEN 'not_due'
                WHEN NOT (footer_amount <=> notice_amount AND footer_amount = amount_due) THEN 'amount_differs'
                WHEN rows_added + rows_removed + rows_changed > 0 THEN 'detail_differs'
                ELSE 'agrees' END AS status""",
        "footer_amount",
        f"CAST(IF(footer_amount IS NULL, NULL, notice_amount) AS {AMOUNT}) AS notice_amount",
        "amount_due AS ledger_amount",
        f"CAST(amount_due - coalesce(footer_amount, 0) AS {AMOUNT}) AS difference",
        *(f"rows_{change}" for change in _CHANGE_TYPES),
    )


def _get_complete_statements(files: DataFrame) -> DataFrame:
    """Return the `payee` and `footer_amount` of each statement whose parts are all present and readable."""
    statements = (
        files.filter("payee IS NOT NULL")
        .groupBy("payee")
        .agg(
            F.sum("amount_due").cast(AMOUNT).alias("footer_amount"),
            (
                F.count_if(F.isnull("fault"))
                == F.max(parse_part_index(F.col("file_name"))) + 1
            ).alias("is_whole"),
        )
    )
    return statements.filter("is_whole AND footer_amount IS NOT NULL").drop("is_whole")


def _diff_visits(archive_visits: DataFrame, ledger_visits: DataFrame) -> DataFrame:
    def nest_details(visits: DataFrame, struct_name: str) -> DataFrame:
        return visits.select(
            "payee", "row_id", F.struct(*DETAIL_COLUMNS[2:]).alias(struct_name)
        )

    joined = nest_details(archive_visits, "in_archive").join(
        nest_details(ledger_visits, "in_ledger"), ["payee", "row_id"], "full"
    )
    change_expr = "CASE WHEN in_archive IS NULL THEN 'added' WHEN in_ledger IS NULL THEN 'removed' ELSE 'changed' END"
    return joined.filter("NOT in_archive <=> in_ledger").withColumn(
        "change", F.expr(change_expr)
    )
