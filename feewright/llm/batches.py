"""Helpers for the steps that run Python and NumPy over Arrow batches."""

import functools
import sys
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from feewright.llm.columns import sanitize_text
from feewright.session import ship_package

# Text is processed in slices of about this size, so memory usage does not depend on the session's batch size.
SLICE_BYTES = 1 << 20
BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def prepare_session(spark: SparkSession) -> None:
    """Ship the package to executors and reduce the Arrow batch size unless it is already configured.

    Each batch has several off-heap copies across the JVM and the Python worker, so Spark's 64 MB default is
    expensive for long texts.
    """
    ship_package(spark)
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, 2 * SLICE_BYTES)


def make_text_udf(
    spark: SparkSession, func: Callable[..., Sequence | pa.Array], return_type: str
) -> Callable[..., Column]:
    """Wrap `func` in an Arrow UDF that takes a text column and any additional columns.

    `func` receives Arrow arrays for a slice of rows, with null text replaced by empty strings, and returns one value
    per row.
    """
    prepare_session(spark)
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    def run(*columns: pa.Array) -> pa.Array:
        results = [
            func(*(column[row_slice] for column in columns))
            for row_slice in iter_slices(columns[0])
        ]
        return pa.concat_arrays(
            [pa.array(result, arrow_type) for result in results or [[]]]
        )

    udf = F.arrow_udf(run, spark_type)
    return lambda text, *extra_cols: udf(sanitize_text(text), *extra_cols)


def iter_slices(texts: pa.Array) -> Iterator[slice]:
    """Yield row slices of about SLICE_BYTES each, without splitting any text."""
    slice_ids = (
        np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64) // SLICE_BYTES
    )
    bounds = [*np.flatnonzero(np.diff(slice_ids, prepend=-1)).tolist(), len(texts)]
    return (slice(start, stop) for start, stop in pairwise(bounds))


def to_utf8_bytes(texts: pa.Array) -> list[bytes]:
    return texts.cast(pa.large_binary()).to_pylist()


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Rebatch rows sorted by integer `keys` so no group spans batches. Yield each batch with its per-row group ids."""
    remainder = None
    for batch in batches:
        if not batch.num_rows:
            continue
        batch = batch if remainder is None else pa.concat_batches([remainder, batch])
        key_changed = np.any(
            [np.diff(batch[key].to_numpy()) != 0 for key in keys], axis=0
        )
        group_ids = np.concatenate([[0], np.cumsum(key_changed)])
        last_group_start = int(np.searchsorted(group_ids, group_ids[-1]))
        remainder = batch[last_group_start:]
        if last_group_start:
            yield batch[:last_group_start], group_ids[:last_group_start]
    if remainder is not None:
        yield remainder, np.zeros(remainder.num_rows, np.int64)


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate the ranges of `counts[i]` consecutive integers starting at each `starts[i]`."""
    return np.repeat(starts - (np.cumsum(counts) - counts), counts) + np.arange(
        counts.sum()
    )


def rolling_hashes(values: np.ndarray, window_size: int) -> np.ndarray:
    """Hash each sliding window of unsigned integers. Hashes keep the input dtype, and their high bits mix best."""
    multiplier = values.dtype.type(0x9E3779B97F4A7C15 >> (64 - 8 * values.itemsize))
    hashes = np.zeros(max(len(values) - window_size + 1, 0), values.dtype)
    for offset in range(window_size):
        hashes += values[offset : offset + len(hashes)]
        hashes *= multiplier
    return hashes


def sigmoid(margins: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -margins))


def to_alnum_code_points(text: str) -> np.ndarray:
    """Convert text to code points, replacing each non-alphanumeric character with a space."""
    return _build_alnum_lookup().take(
        np.frombuffer(text.encode("utf-32-le"), np.uint32)
    )


@functools.cache
def _build_alnum_lookup() -> np.ndarray:
    code_points = np.arange(sys.maxunicode + 1, dtype=np.uint32)
    return np.where(
        np.strings.isalnum(code_points.view("U1")), code_points, np.uint32(ord(" "))
    )
