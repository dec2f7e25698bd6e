"""Helpers for the few steps that need Python on the executors: reading and writing ZIP files."""

import gc
import tempfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from typing import IO, Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from feewright.session import heavy_task_count, ship_package

Record = dict[str, Any]
Batches = Iterable[pa.RecordBatch]

_ARROW_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_INPUT_BATCH_BYTES = 2 << 20

_OUTPUT_BATCH_BYTES = 1 << 20
_ITEM_OVERHEAD_BYTES = 256
_SPILL_THRESHOLD_BYTES = 1 << 20


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: StructType | str
) -> DataFrame:
    """Apply `func` to each partition, using small Arrow batches unless the session already sets a batch size.

    Python holds several copies of a batch, and rows with files or long lists reach Spark's 64 MB limit.
    The setting is not restored afterwards, because the result is evaluated lazily.
    """
    spark = df.sparkSession
    ship_package(spark)
    if spark.conf.get(_ARROW_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_SETTING, _INPUT_BATCH_BYTES)
    return df.mapInArrow(func, schema)


def map_records(
    df: DataFrame,
    func: Callable[[Batches], Iterable[Record]],
    schema: str,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Apply `func` to each partition. It must yield records with the input's `keep` columns and those in `schema`."""
    output_schema = StructType(
        [*(df.schema[name] for name in keep), *StructType.fromDDL(schema)]
    ).toNullable()
    arrow_schema = to_arrow_schema(output_schema)

    def process_partition(batches: Batches) -> Iterator[pa.RecordBatch]:
        pending, pending_bytes = [], 0
        for record in func(batches):
            pending.append(record)
            pending_bytes += _estimate_size(record.get("content"))
            if pending_bytes >= _OUTPUT_BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(pending, arrow_schema)
                pending, pending_bytes = [], 0
        if pending:
            yield pa.RecordBatch.from_pylist(pending, arrow_schema)

    return map_batches(df, process_partition, output_schema)


def repartition_jobs(jobs: DataFrame) -> DataFrame:
    """Repartition small but expensive rows across all tasks; based on size alone, Spark would use one partition."""
    return jobs.repartition(heavy_task_count(jobs.sparkSession))


def iter_records(batches: Batches) -> Iterator[Record]:
    for batch in batches:
        yield from batch.to_pylist()


def concat_adjacent_bytes(
    batches: Batches, key_cols: Sequence[str], value_cols: Sequence[str]
) -> Iterator[Record]:
    """Merge adjacent rows with equal non-null `key_cols` into the last one, concatenating their `value_cols`.

    Python then handles one record per file and batch rather than one per row. Rows are never merged across batches.
    """
    for batch in batches:
        if not batch.num_rows:
            continue
        key_changed = np.zeros(batch.num_rows - 1, dtype=bool)
        for key in key_cols:
            key_changed |= pc.not_equal(batch[key][1:], batch[key][:-1]).to_numpy(
                zero_copy_only=False
            )
        offsets = np.concatenate(
            [[0], np.flatnonzero(key_changed) + 1, [batch.num_rows]]
        )
        merged = batch.drop_columns(value_cols).take(offsets[1:] - 1)
        for name in value_cols:
            chunks = pa.ListArray.from_arrays(offsets, batch[name].cast(pa.binary()))
            merged = merged.append_column(name, pc.binary_join(chunks, b""))
        yield from merged.to_pylist()


def create_spill_buffer() -> IO[bytes]:
    """Create an in-memory buffer that spills to an anonymous local file when large. Closing it deletes the file."""
    return tempfile.SpooledTemporaryFile(_SPILL_THRESHOLD_BYTES)


@contextmanager
def buffered(blocks: Iterable[bytes]) -> Iterator[IO[bytes]]:
    """Yield a seekable file containing the concatenated `blocks`."""
    with create_spill_buffer() as buffer:
        for block in blocks:
            buffer.write(block)
        yield buffer


def iter_blocks(source: IO[bytes]) -> Iterator[bytes]:
    """Read `source` in small blocks, starting from its current position."""
    while block := source.read(1 << 16):
        yield block


@contextmanager
def collector_paused() -> Iterator[None]:
    """Temporarily disable cyclic garbage collection to avoid repeated traversals of a large acyclic tree."""
    gc.disable()
    try:
        yield
    finally:
        gc.enable()


def _estimate_size(content: bytes | list | None) -> int:
    if isinstance(content, list):
        return _ITEM_OVERHEAD_BYTES * (len(content) + 1)
    return _ITEM_OVERHEAD_BYTES + len(content or b"")
