"""Ingest workbooks and manually entered rows into tables, and report invalid input.

Reports are written as tables in the output folder: `rejected` lists the files that failed validation, and
`unread_fees` lists the fee cells that could not be parsed as a valid number.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feewright.functions.flags import is_payable
from feewright.functions.money import sum_amount
from feewright.operators.ledger import parse_raw_visits
from feewright.schema import LEDGER_COLUMNS
from feewright.sources.uploads import (
    ID_INDEX,
    OK,
    get_current_versions,
    read_folder,
    read_payees,
    read_visits,
    validate,
)
from feewright.storage.table import Table
from feewright.storage.workspace import pin


def write_rejected_files(files: DataFrame, output: str) -> None:
    Table(files.sparkSession, f"{output}/rejected").replace(
        files.filter(F.col("status") != OK)
    )


def write_unparsed_fees(rows: DataFrame, output: str) -> None:
    unparsed_fees = rows.filter("unread_fee IS NOT NULL").select(
        "workbook_id", "row_no", "unread_fee"
    )
    Table(rows.sparkSession, f"{output}/unread_fees").replace(unparsed_fees)


def validate_uploads(uploads: DataFrame, output: str) -> DataFrame:
    """Return each upload's validation status, with `is_current` marking the latest valid version of each path."""
    files = pin(validate(uploads))
    write_rejected_files(files, output)
    current = get_current_versions(files).selectExpr(
        "workbook_id", "true AS is_current"
    )
    return files.join(current, "workbook_id", "left").fillna(False, ["is_current"])


def ingest_visits(spark: SparkSession, folder: str, output: str) -> DataFrame:
    """Return the visit rows of every valid workbook in `folder`, each with its `workbook_id` and `row_no`."""
    parsed = read_visits(read_folder(spark, folder, f"{output}/{ID_INDEX}"))
    write_rejected_files(parsed.files, output)
    write_unparsed_fees(parsed.rows, output)
    return parsed.rows.drop("unread_fee")


def ingest_payees(spark: SparkSession, folder: str, output: str) -> DataFrame:
    """Return the registry rows of every valid workbook in `folder`, each with its `workbook_id` and `row_no`."""
    parsed = read_payees(read_folder(spark, folder, f"{output}/{ID_INDEX}"))
    write_rejected_files(parsed.files, output)
    return parsed.rows


class WorkbookLanding:
    """Landing tables for workbooks: `visits` holds the latest valid version of each path, and `log` lists all files."""

    def __init__(self, spark: SparkSession, folder: str):
        self.visits = Table(spark, f"{folder}/visits", key=["path"])
        self.log = Table(spark, f"{folder}/log")

    def load(self, uploads: DataFrame) -> None:
        """Load the uploads that are not in the log yet. Handles duplicate and out-of-order uploads."""
        logged = self.log.read() if self.log.exists() else None
        parsed = read_visits(
            uploads
            if logged is None
            else uploads.join(logged, "workbook_id", "left_anti")
        )
        all_files = parsed.files if logged is None else parsed.files.unionByName(logged)
        latest = (
            get_current_versions(all_files)
            .join(parsed.files, "workbook_id", "left_semi")
            .drop("versions")
        )
        self.visits.write(parsed.rows.join(latest, "workbook_id"), remove=latest)
        # Write the log last: if the job fails between the two writes, a retry reloads these files.
        self.log.write(parsed.files)

    def summary(self) -> DataFrame:
        """Return each path's current version, number of valid versions, stored row counts and payable fees."""
        visit_stats = (
            self.visits.read()
            .groupBy("path", "workbook_id")
            .agg(
                F.count("*").alias("row_count"),
                F.count_if(is_payable()).alias("payable_rows"),
                sum_amount(where=is_payable()).alias("payable_fees"),
            )
        )
        return (
            get_current_versions(self.log.read())
            .join(visit_stats, ["path", "workbook_id"], "left")
            .fillna(0)
        )


class RawVisitLanding:
    """Landing tables for raw visits: a typed `ledger`, and a `quarantine` for rows with an unparseable date or fee."""

    def __init__(self, spark: SparkSession, folder: str):
        self.ledger = Table(spark, f"{folder}/ledger", key=["row_id"])
        self.quarantine = Table(spark, f"{folder}/quarantine", key=["row_id"])

    def load(self, raw: DataFrame, day_first: bool = False) -> None:
        """Upsert each row into the ledger or the quarantine, replacing its previous version in either table."""
        parsed = pin(parse_raw_visits(raw, day_first))
        valid = parsed.filter("reason IS NULL")
        invalid = parsed.filter("reason IS NOT NULL")
        corrected = (
            self.quarantine.read().join(valid, "row_id", "left_semi")
            if self.quarantine.exists()
            else None
        )
        self.ledger.write(valid.select(*LEDGER_COLUMNS), remove=invalid)
        self.quarantine.write(invalid, remove=corrected)

    def destinations(self) -> DataFrame:
        """Return each row's destination table, with its date and fee where they could be parsed."""
        accepted = self.ledger.read().withColumn("destination", F.lit("ledger"))
        quarantined = self.quarantine.read().withColumn(
            "destination", F.lit("quarantine")
        )
        rows = accepted.unionByName(quarantined, allowMissingColumns=True)
        return rows.select("row_id", "destination", "reason", "performed_on", "fee")
