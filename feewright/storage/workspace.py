"""Persist intermediate results in the cluster's shared folder so they survive executor loss."""

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from feewright.storage import filesystem

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_spool_folder: ContextVar[str | None] = ContextVar("spool_folder", default=None)


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that `spark.checkpoint.dir` names. Only a local session may go without one."""
    sc = spark.sparkContext
    checkpoint_dir = sc.getCheckpointDir()
    folder = spark.conf.get(CHECKPOINT_SETTING, None) or checkpoint_dir
    if folder is None:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that every executor can reach"
            )
        folder = tempfile.mkdtemp(prefix="feewright-")
        atexit.register(shutil.rmtree, folder, ignore_errors=True)
    if checkpoint_dir is None:
        sc.setCheckpointDir(folder)
    return filesystem.qualify_path(spark, folder)


def new_temp_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique location under the shared folder."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


@contextmanager
def scratch_folder(parent: str) -> Iterator[str]:
    """Create a hidden temporary folder in `parent` and delete it on exit."""
    location = f"{parent}/_scratch-{uuid.uuid4().hex}"
    arrow_fs, path = filesystem.resolve(location)
    arrow_fs.create_dir(path)
    try:
        yield location
    finally:
        if filesystem.exists(location):
            arrow_fs.delete_dir(path)


def pin(df: DataFrame) -> DataFrame:
    """Eagerly compute `df` and truncate its lineage with a reliable checkpoint."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def checkpoint_with_metrics(
    df: DataFrame, **aggregates: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Checkpoint `df` with `pin` and collect aggregate metrics without running an extra job."""
    observed_df, observation = _attach_observation(df, aggregates)
    return pin(observed_df), observation.get


def compute_metrics(df: DataFrame, **aggregates: Column) -> dict[str, Any]:
    """Compute aggregate metrics over all rows in a single job with no shuffle."""
    observed_df, observation = _attach_observation(df, aggregates)
    observed_df.write.format("noop").mode("append").save()
    return observation.get


def materialize_to_parquet(df: DataFrame) -> DataFrame:
    """Write `df` to Parquet and read it back. Prefer this to `pin` when large results benefit from column pruning."""
    spark = df.sparkSession
    location = (
        f"{_spool_folder.get() or get_shared_folder(spark)}/spool-{uuid.uuid4().hex}"
    )
    df.write.parquet(location)
    return spark.read.schema(df.schema).parquet(location)


def prepare_skew_join_lookup(aggregated_df: DataFrame) -> DataFrame:
    """Materialize an aggregate before joining it to a potentially skewed DataFrame.

    Spark splits a skewed partition only if both sides of the join read directly from a shuffle. An aggregate
    on the join key does not, unless it is materialized first. Spark then also knows its actual size and
    broadcasts it if it is under the session's threshold, which avoids shuffling the large side entirely.
    """
    return materialize_to_parquet(aggregated_df)


@contextmanager
def short_lived_spools(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the `materialize_to_parquet` output written in this context. Required for long-running jobs."""
    with scratch_folder(get_shared_folder(spark)) as folder:
        token = _spool_folder.set(folder)
        try:
            yield
        finally:
            _spool_folder.reset(token)


def _attach_observation(
    df: DataFrame, aggregates: dict[str, Column]
) -> tuple[DataFrame, Observation]:
    observation = Observation()
    return (
        df.observe(
            observation, *(expr.alias(name) for name, expr in aggregates.items())
        ),
        observation,
    )
