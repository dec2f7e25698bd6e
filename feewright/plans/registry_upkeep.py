"""Maintain one current tax identity per doctor."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feewright.operators.registry import get_latest_registrations
from feewright.schema import TAX_IDENTITY_COLUMNS
from feewright.sources.uploads import read_payees
from feewright.storage.table import Table


class StoredRegistry:
    """Registry table with the latest record per payee, upserted from the registry sheets of uploaded workbooks."""

    def __init__(self, spark: SparkSession, path: str):
        self.table = Table(spark, path, key=["payee"])

    def start(self, registry: DataFrame) -> None:
        """Initialize the table with each payee's latest registration. No-op if already initialized."""
        lineage_columns = [
            "CAST(NULL AS long) AS workbook_id",
            "CAST(NULL AS long) AS row_no",
        ]
        self.table.replace(
            get_latest_registrations(registry).selectExpr("*", *lineage_columns),
            tag="start",
        )

    def update(self, uploads: DataFrame) -> None:
        """Upsert from the valid workbooks in `uploads`, skipping records that are not newer than the stored row."""
        registrations = read_payees(uploads).rows.filter(F.isnotnull("payee"))
        latest = registrations.groupBy("payee").agg(
            F.max(F.struct("workbook_id", "row_no", *TAX_IDENTITY_COLUMNS)).alias(
                "latest"
            )
        )
        stored_versions = self.table.read().selectExpr(
            "payee", "struct(workbook_id, row_no) AS stored"
        )
        updates = latest.select("payee", "latest.*").join(
            stored_versions, "payee", "left"
        )
        self.table.write(
            updates.filter("stored IS NULL OR stored < struct(workbook_id, row_no)")
        )

    def compare(self, registry: DataFrame) -> DataFrame:
        """Return the stored identities, each labeled inserted, updated or unchanged relative to `registry`."""
        identity_expr = f"struct({', '.join(TAX_IDENTITY_COLUMNS)})"
        baseline = get_latest_registrations(registry).selectExpr(
            "payee", f"{identity_expr} AS before"
        )
        outcome_expr = f"IF(before IS NULL, 'inserted', IF(before = {identity_expr}, 'unchanged', 'updated'))"
        joined = self.table.read().join(baseline, "payee", "left")
        return joined.selectExpr(
            "payee", *TAX_IDENTITY_COLUMNS, "workbook_id", f"{outcome_expr} AS outcome"
        )
