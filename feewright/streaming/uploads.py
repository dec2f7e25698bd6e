"""Generate a payment archive for each uploaded workbook as it arrives."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from feewright.plans.payment_run import RunOptions, pay_each_upload, run_log
from feewright.storage.workspace import materialize_to_parquet
from feewright.streaming.job import StreamJob


class UploadRuns(StreamJob):
    """Execute one payment run per upload. The result is the run log, including failed uploads.

    Uploads already in the log are skipped. An upload from an interrupted batch is reprocessed; its archive
    is named after the upload, so it is overwritten rather than duplicated.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        run_date: dt.date | None = None,
        options: RunOptions = RunOptions(),
    ):
        super().__init__(spark, folder)
        self.run_date, self.options = run_date, options
        self.log = run_log(spark, self.folder)

    def transform(self, uploads: DataFrame) -> DataFrame:
        return uploads

    def store(self, batch_df: DataFrame, tag: str) -> None:
        if self.log.exists():
            batch_df = batch_df.join(self.log.read(), "workbook_id", "left_anti")
        pay_each_upload(
            materialize_to_parquet(batch_df), self.folder, self.run_date, self.options
        )

    def read(self) -> DataFrame:
        return self.log.read()
