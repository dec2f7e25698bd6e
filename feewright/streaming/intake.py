"""Streaming jobs that monitor ledger entries. Timestamps are local wall-clock times; late data is never dropped."""

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feewright.functions.dates import entry_date, entry_lag_days, month_index
from feewright.functions.flags import all_not_null, is_confirmed, is_payable, is_unsent
from feewright.functions.keys import composite_key, split_composite_key
from feewright.functions.money import sum_amount
from feewright.operators.edits import is_delete
from feewright.schema import VISIT_KEY_COLUMNS
from feewright.storage import filesystem
from feewright.storage.table import Table
from feewright.storage.workspace import (
    pin,
    checkpoint_with_metrics,
    materialize_to_parquet,
)
from feewright.streaming.job import StreamJob, row_range_partition


class DuplicateAlerts(StreamJob):
    """Emit an alert for each duplicated visit, in the micro-batch where the duplicate arrives."""

    is_stateful = True

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.alerts = Table(spark, f"{self.folder}/alerts", key=VISIT_KEY_COLUMNS)

    def transform(self, ledger: DataFrame) -> DataFrame:
        # Nearly every row is a distinct visit, so the grouping key dominates shuffle and state size.
        # One composite string is smaller than four strings, each with its own offset and padding.
        *string_cols, date_col = VISIT_KEY_COLUMNS
        group_key = [composite_key(string_cols).alias("visit"), date_col]
        visit_cols = [*split_composite_key("visit", string_cols), date_col]
        if self._state_is_keyed_by_columns():
            group_key = visit_cols = VISIT_KEY_COLUMNS
        visits = ledger.filter(all_not_null(*VISIT_KEY_COLUMNS)).groupBy(*group_key)
        duplicates = visits.agg(
            F.count("*").alias("copies"),
            F.min("row_id").alias("first_row_id"),
            F.max("row_id").alias("last_row_id"),
            F.count_if(is_payable()).alias("payable_copies"),
        ).filter("copies > 1")
        return duplicates.select(
            *visit_cols, "copies", "first_row_id", "last_row_id", "payable_copies"
        )

    def store(self, batch_df: DataFrame, tag: str) -> None:
        self.alerts.write(batch_df)

    def read(self) -> DataFrame:
        return self.alerts.read()

    def _state_is_keyed_by_columns(self) -> bool:
        """Return whether existing state uses the five-column key. Spark cannot change a state store's key schema."""
        checkpoint_path = f"{self.folder}/checkpoint"
        if not any(
            entry.base_name.isdigit()
            for entry in filesystem.list_folder(f"{checkpoint_path}/commits")
        ):
            return False
        return self.spark.read.format("statestore").load(checkpoint_path).select(
            "key.*"
        ).columns == list(VISIT_KEY_COLUMNS)


class WeeklyIntake(StreamJob):
    """Aggregate row counts, late rows and payable fees per site over a `days`-day window that slides by one day."""

    is_stateful = True

    def __init__(
        self, spark: SparkSession, folder: str, days: int = 7, late_after_days: int = 30
    ):
        super().__init__(spark, folder)
        self.days = days
        self.late_after_days = late_after_days
        self.windows = Table(
            spark, f"{self.folder}/windows", key=["site", "window_start"]
        )

    def transform(self, ledger: DataFrame) -> DataFrame:
        window_starts = F.explode(
            F.array(*(F.date_sub("entry_day", offset) for offset in range(self.days)))
        )
        entries = ledger.filter(all_not_null("site", "entered_at")).withColumn(
            "entry_day", entry_date()
        )
        return (
            entries.withColumn("window_start", window_starts)
            .groupBy("site", "window_start")
            .agg(
                F.count("*").alias("row_count"),
                F.count_if(entry_lag_days() > self.late_after_days).alias("late_rows"),
                sum_amount(where=is_payable()).alias("payable_fees"),
            )
        )

    def store(self, batch_df: DataFrame, tag: str) -> None:
        self.windows.write(batch_df)

    def read(self) -> DataFrame:
        return self.windows.read()


class EntrySessions(StreamJob):
    """Sessionize each site's entries, starting a new session after inactivity longer than `gap`.

    Spark's session windows require a watermark, which would drop late rows, and send all rows of a site through
    one task. Instead, rows are pre-aggregated into time buckets of length `gap`, which cannot contain a session
    boundary. These partial aggregates are then merged with nearby stored sessions.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        gap: dt.timedelta = dt.timedelta(minutes=30),
    ):
        super().__init__(spark, folder)
        self.gap = gap
        month = month_index(F.col("last_entry").cast("date"))
        self.sessions = Table(
            spark,
            f"{self.folder}/sessions",
            key=["site", "last_entry"],
            partition=month,
        )

    def transform(self, ledger: DataFrame) -> DataFrame:
        return ledger.filter(all_not_null("site", "entered_at")).select(
            "site",
            F.col("entered_at").alias("first_entry"),
            F.col("entered_at").alias("last_entry"),
            F.lit(1).alias("row_count"),
            (~is_confirmed()).cast("int").alias("unconfirmed_rows"),
            F.col("fee").alias("fees"),
        )

    def store(self, batch_df: DataFrame, tag: str) -> None:
        second_of_day = (
            "hour(first_entry) * 3600 + minute(first_entry) * 60 + second(first_entry)"
        )
        time_bucket = F.floor(
            F.expr(f"86400L * unix_date(date(first_entry)) + {second_of_day}")
            / int(self.gap.total_seconds())
        )
        intervals = batch_df.groupBy("site", time_bucket.alias("stretch")).agg(
            *self._sums()
        )
        intervals, metrics = checkpoint_with_metrics(
            intervals, month=month_index((F.min("first_entry") - self.gap).cast("date"))
        )
        if self.sessions.exists() and metrics["month"] is not None:
            site_bounds = intervals.groupBy("site").agg(
                (F.min("first_entry") - self.gap).alias("earliest"),
                (F.max("last_entry") + self.gap).alias("latest"),
            )
            # Prune partitions: a session that ended more than `gap` before the batch's earliest entry cannot change.
            recent_sessions = self.sessions.read(
                lambda month: month >= metrics["month"]
            )
            overlapping = recent_sessions.join(site_bounds, "site").filter(
                "last_entry >= earliest AND first_entry <= latest"
            )
            intervals = intervals.unionByName(
                overlapping.drop("earliest", "latest"), allowMissingColumns=True
            )

        # Stored sessions have a null `stretch`, so they sort before new rows with the same timestamp.
        site_window = Window.partitionBy("site").orderBy("first_entry", "stretch")
        previous_end = F.max("last_entry").over(
            site_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        intervals = intervals.withColumn(
            "after_pause", F.col("first_entry") > previous_end + self.gap
        )
        running_window = site_window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        intervals = intervals.withColumn(
            "session", F.count_if("after_pause").over(running_window)
        )
        is_changed = F.count("stretch").over(Window.partitionBy("site", "session")) > 0
        changed = pin(
            intervals.withColumn("is_changed", is_changed).filter("is_changed")
        )
        sessions = changed.groupBy("site", "session").agg(*self._sums()).drop("session")
        self.sessions.write(sessions, remove=changed.filter("stretch IS NULL"), tag=tag)

    def read(self) -> DataFrame:
        return self.sessions.read()

    @staticmethod
    def _sums() -> list[Column]:
        return [
            F.min("first_entry").alias("first_entry"),
            F.max("last_entry").alias("last_entry"),
            F.sum("row_count").alias("row_count"),
            F.sum("unconfirmed_rows").alias("unconfirmed_rows"),
            sum_amount("fees").alias("fees"),
        ]


class ConfirmationDelays(StreamJob):
    """Match each visit entered as unconfirmed to the first edit that confirms it within `max_wait`, if any.

    Either side may arrive first and arbitrarily late, so both are persisted in tables. A stream-stream outer
    join would require watermarks, and would put all edits of one row into one state partition.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        max_wait: dt.timedelta = dt.timedelta(days=60),
    ):
        super().__init__(spark, folder)
        self.patience = max_wait
        self.confirmations = Table(
            spark, f"{self.folder}/confirmations", partition=row_range_partition()
        )
        self.waits = Table(
            spark,
            f"{self.folder}/waits",
            key=["row_id"],
            partition=row_range_partition(),
        )

    def transform(self, ledger: DataFrame, edits: DataFrame) -> DataFrame:
        unconfirmed = ledger.filter(
            is_unsent() & ~is_confirmed() & F.isnotnull("entered_at")
        )
        confirmations = edits.filter(~is_delete() & is_confirmed()).select(
            "row_id", "edited_at"
        )
        return unconfirmed.select("row_id", "payee", "entered_at").unionByName(
            confirmations, allowMissingColumns=True
        )

    def store(self, batch_df: DataFrame, tag: str) -> None:
        batch_df = materialize_to_parquet(batch_df)
        confirmations = batch_df.filter("edited_at IS NOT NULL").select(
            "row_id", "edited_at"
        )
        visits = batch_df.filter("entered_at IS NOT NULL").select(
            "row_id", "payee", "entered_at"
        )
        self.confirmations.write(confirmations, tag=tag)
        if self.waits.exists():
            confirmed_ids = confirmations.select("row_id").distinct()
            affected_waits = self.waits.read_near(confirmations).join(
                confirmed_ids, "row_id", "left_semi"
            )
            visits = affected_waits.select(visits.columns).union(visits)

        within_max_wait = F.col("edited_at").between(
            F.col("entered_at"), F.col("entered_at") + self.patience
        )
        # Use an inner join and a union, because Spark cannot split a hot key on the nullable side of an outer join.
        matches = visits.join(self.confirmations.read_near(batch_df), "row_id").filter(
            within_max_wait
        )
        waits = visits.unionByName(matches, allowMissingColumns=True).groupBy(
            visits.columns
        )
        confirmed_at = F.min("edited_at")
        wait_days = F.datediff(confirmed_at.cast("date"), entry_date())
        self.waits.write(
            waits.agg(confirmed_at.alias("confirmed_at"), wait_days.alias("wait_days"))
        )

    def read(self) -> DataFrame:
        return self.waits.read()
