"""SparkSession setup and configuration helpers. Jobs can run on any session, not only one built here."""

import io
import weakref
import zipfile
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from importlib import resources
from importlib.resources.abc import Traversable

from pyspark import SparkContext
from pyspark.sql import SparkSession

from feewright.storage import filesystem, workspace

_DEFAULT_CONF = {
    "spark.ui.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # A payment run generates more classes than the default codegen cache holds, and streaming jobs reuse them.
    "spark.sql.codegen.cache.maxEntries": "3000",
    # Recording the Python call site of every column expression takes longer than planning the query.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_contexts_with_package: weakref.WeakSet[SparkContext] = weakref.WeakSet()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with checkpoint cleanup and no web UI. Omit `master` when using spark-submit."""
    builder = SparkSession.builder.appName("feewright").config(map=_DEFAULT_CONF)
    if master:
        builder = builder.master(master)
    return builder.config(map=dict(settings or {})).getOrCreate()


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override Spark SQL settings, restoring the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def heavy_task_count(spark: SparkSession) -> int:
    """Return the task count for stages with high task startup cost whose partitions Spark will not coalesce.

    Clamps the shuffle partition count to one to three tasks per core, with no upper bound under dynamic allocation.
    """
    cores = spark.sparkContext.defaultParallelism
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    dynamic_allocation = (
        spark.conf.get("spark.dynamicAllocation.enabled", "false").lower() == "true"
    )
    return max(
        cores,
        (
            shuffle_partitions
            if dynamic_allocation
            else min(shuffle_partitions, 3 * cores)
        ),
    )


def get_max_shuffle_partitions(spark: SparkSession) -> int:
    """Return the largest shuffle partition count that needs no more memory than the session's default shuffles.

    Up to Spark's bypass merge threshold, tasks write rows directly to partition files; above it, they buffer and sort.
    """
    bypass_threshold = int(
        spark.sparkContext.getConf().get(
            "spark.shuffle.sort.bypassMergeThreshold", "200"
        )
    )
    return max(bypass_threshold, int(spark.conf.get("spark.sql.shuffle.partitions")))


def ship_package(spark: SparkSession) -> None:
    """Make this package importable on the executors, once per application."""
    sc = spark.sparkContext
    if sc in _contexts_with_package:
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for name, source in _iter_module_sources(
            resources.files(__package__), __package__
        ):
            archive.writestr(name, source)
    zip_path = f"{workspace.new_temp_folder(spark, __package__)}.zip"
    filesystem.write_file(zip_path, [buffer.getvalue()])
    sc.addPyFile(zip_path)
    _contexts_with_package.add(sc)


def _iter_module_sources(
    folder: Traversable, prefix: str
) -> Iterator[tuple[str, bytes]]:
    for entry in folder.iterdir():
        if entry.is_dir():
            yield from _iter_module_sources(entry, f"{prefix}/{entry.name}")
        elif entry.name.endswith(".py"):
            yield f"{prefix}/{entry.name}", entry.read_bytes()
