"""Streaming jobs that update amounts due as ledger rows and edits arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feewright.functions.dates import format_month
from feewright.functions.flags import is_complete, is_payable
from feewright.functions.money import sum_amount
from feewright.operators.edits import is_delete, get_latest_edits, to_baseline_edits
from feewright.operators.ledger import payable_visits
from feewright.operators.statements import (
    compute_amounts_due,
    has_line_keys,
    build_statement_lines,
)
from feewright.schema import LINE_KEYS
from feewright.storage.table import Table
from feewright.storage.workspace import (
    prepare_skew_join_lookup,
    pin,
    materialize_to_parquet,
)
from feewright.streaming.job import StreamJob, row_range_partition


class PayeeTotals(StreamJob):
    """Maintain each payee's amount due and registration status. Streaming state is one row per payee."""

    is_stateful = True

    def __init__(self, spark: SparkSession, folder: str, registry: DataFrame):
        super().__init__(spark, folder)
        self.names = registry.selectExpr("payee", "true AS registered").distinct()
        self.totals = Table(spark, f"{self.folder}/totals", key=["payee"])

    def transform(self, ledger: DataFrame) -> DataFrame:
        visits = ledger.filter(is_payable()).withColumn("service_month", format_month())
        return compute_amounts_due(visits).drop("billed_rows")

    def store(self, batch: DataFrame, tag: str) -> None:
        self.totals.write(batch)

    def read(self) -> DataFrame:
        # Join at read time so a doctor who registers later shows as registered without needing a new visit.
        return (
            self.totals.read()
            .join(self.names, "payee", "left")
            .fillna(False, ["registered"])
        )


class StatementLines(StreamJob):
    """Maintain statement lines, assigning late-arriving rows to their service month and keeping lists in ledger order.

    The number of visits per line is unbounded, so they are stored as table rows rather than as a single
    state store value. Each micro-batch recomputes only the affected lines.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        month = F.expr("bigint(replace(service_month, '-'))")
        self.visits = Table(spark, f"{self.folder}/visits", partition=month)
        self.lines = Table(
            spark, f"{self.folder}/lines", key=LINE_KEYS, partition=month
        )

    def transform(self, ledger: DataFrame) -> DataFrame:
        return (
            payable_visits(ledger)
            .filter(has_line_keys())
            .withColumn("line_hash", F.xxhash64(*LINE_KEYS))
        )

    def store(self, batch: DataFrame, tag: str) -> None:
        batch = materialize_to_parquet(batch)
        self.visits.write(batch, tag=tag)
        affected_keys = prepare_skew_join_lookup(batch.select("line_hash").distinct())
        self.lines.write(
            build_statement_lines(
                pin(
                    self.visits.read_near(batch).join(
                        affected_keys, "line_hash", "left_semi"
                    )
                )
            )
        )

    def read(self) -> DataFrame:
        return self.lines.read()


class IncrementalPayeeTotals(StreamJob):
    """Incrementally maintain each payee's amount due from a stream of ledger edits.

    The `shares` table stores each row's contribution to a payee's total and the edit that produced it. A newer
    edit retracts the previous contribution and applies its own. Stale and duplicate edits are ignored.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.shares = Table(
            spark,
            f"{self.folder}/shares",
            key=["row_id"],
            partition=row_range_partition(),
        )
        self.totals = Table(spark, f"{self.folder}/totals", key=["payee"])

    def begin_with(self, ledger: DataFrame) -> None:
        """Initialize the tables from the ledger snapshot before any edits. No-op if already initialized."""
        self.shares.replace(
            self.transform(to_baseline_edits(ledger.filter(is_payable()))), tag="start"
        )
        self.totals.replace(self._sum(self.shares.read()), tag="start")

    def transform(self, edits: DataFrame) -> DataFrame:
        return edits.select(
            "row_id",
            "edited_at",
            "edit_id",
            F.when(is_payable() & ~is_delete(), F.col("payee")).alias("payee"),
            F.lit(1).alias("payable_rows"),
            F.when(is_complete(), F.col("fee")).alias("amount_due"),
        )

    def store(self, batch: DataFrame, tag: str) -> None:
        latest_edits = prepare_skew_join_lookup(get_latest_edits(batch))
        existing = self.shares.read_near(latest_edits).join(
            latest_edits, "row_id", "left_semi"
        )
        joined = latest_edits.join(
            existing.selectExpr("row_id", "struct(*) AS old"), "row_id", "left"
        )
        updates = pin(
            joined.filter(
                "old.edit_id IS NULL OR (old.edited_at, old.edit_id) < (edited_at, edit_id)"
            )
        )
        deltas = updates.selectExpr(
            "stack(2, payee, 1, amount_due, old.payee, -1, -old.amount_due) AS (payee, payable_rows, amount_due)"
        )
        previous_totals = self.totals.read().join(
            deltas.select("payee").distinct(), "payee", "left_semi"
        )
        # Write totals first, since they depend on the old `shares` rows. The tag prevents double counting on retry.
        self.totals.write(self._sum(previous_totals.unionByName(deltas)), tag=tag)
        self.shares.write(updates, tag=tag)

    def read(self) -> DataFrame:
        return self.totals.read().filter("payable_rows > 0")

    @staticmethod
    def _sum(contributions: DataFrame) -> DataFrame:
        by_payee = contributions.filter(F.isnotnull("payee")).groupBy("payee")
        return by_payee.agg(
            F.sum("payable_rows").alias("payable_rows"),
            sum_amount("amount_due").alias("amount_due"),
        )
