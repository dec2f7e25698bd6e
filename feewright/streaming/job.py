"""Base class and shared helpers for streaming jobs."""

import math
from abc import ABC, abstractmethod

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from feewright.session import heavy_task_count, session_settings, ship_package
from feewright.storage import filesystem
from feewright.storage.workspace import new_temp_folder, short_lived_spools

# Ledger rows can arrive arbitrarily late, so state is never evicted. RocksDB keeps it off the heap.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
ROW_IDS_PER_RANGE = 1 << 22
_NUM_RANGE_PARTITIONS = 1024


class StreamJob(ABC):
    """A streaming job that maintains its output tables and checkpoint in one folder.

    After a restart, Spark can replay the last micro-batch, so `store` must be idempotent: it should either write
    absolute values instead of increments or tag its writes with the batch ID. Tables that `store` uses for
    lookups are partitioned, and only the partitions that the batch touches are read.
    """

    # Whether `transform` aggregates. If so, each micro-batch contains the updated aggregate rows.
    is_stateful = False

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = filesystem.qualify_path(spark, folder)

    @abstractmethod
    def transform(self, *streams: DataFrame) -> DataFrame:
        """Apply the job's streaming transformations to the input streams."""

    @abstractmethod
    def store(self, batch_df: DataFrame, tag: str) -> None:
        """Update the output tables with one micro-batch from `transform`."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the result as of the last stored micro-batch."""

    def start(
        self, *streams: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start or resume the query. Run every `trigger_interval` (e.g. "1 minute"), or until caught up if unset."""
        ship_package(self.spark)
        writer = (
            self.transform(*streams)
            .writeStream.outputMode("update" if self.is_stateful else "append")
            .option("checkpointLocation", f"{self.folder}/checkpoint")
            .foreachBatch(self._store_batch)
        )
        writer = (
            writer.trigger(processingTime=trigger_interval)
            if trigger_interval
            else writer.trigger(availableNow=True)
        )
        state_settings = {
            **_STATE_SETTINGS,
            "spark.sql.shuffle.partitions": str(heavy_task_count(self.spark)),
        }
        with session_settings(self.spark, state_settings if self.is_stateful else {}):
            return writer.start()

    def catch_up(self, *streams: DataFrame) -> DataFrame:
        """Process all available data and return the result."""
        self.start(*streams).awaitTermination()
        return self.read()

    def _store_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        with short_lived_spools(self.spark):
            self.store(batch_df, f"batch-{batch_id}")


def row_range_partition() -> Column:
    """Return a partition expression over `row_id` ranges. Rows entered or edited together usually have nearby IDs."""
    return F.expr(f"pmod(row_id DIV {ROW_IDS_PER_RANGE}, {_NUM_RANGE_PARTITIONS})")


def replay_as_stream(
    spark: SparkSession, path: str, schema: str, num_batches: int = 3
) -> DataFrame:
    """Stream the Parquet table at `path` in roughly `num_batches` micro-batches, to backfill a job.

    The file source reads whole files, so a table with too few is first copied into smaller files.
    """
    source_path = filesystem.qualify_path(spark, path)
    df = spark.read.schema(schema).parquet(source_path)
    num_files = len(df.inputFiles())
    if num_files < num_batches:
        source_path = new_temp_folder(spark, "feed")
        # Write several files per batch so that batches are evenly sized and read in parallel.
        df.write.option(
            "maxRecordsPerFile", math.ceil(df.count() / (4 * num_batches))
        ).parquet(source_path)
        num_files = len(spark.read.schema(schema).parquet(source_path).inputFiles())
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", math.ceil(num_files / num_batches))
        .parquet(source_path)
    )
