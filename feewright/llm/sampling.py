"""Reproducible, fixed-size, hash-based sampling.

Spark merges the top-k rows of every partition in a single task, which with many partitions receives nearly all rows.
Keys whose hash is far too high to be sampled are therefore filtered out before the shuffle, so that task's input does
not grow with the table.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feewright.storage.workspace import materialize_to_parquet


def sample_rows(df: DataFrame, size: int) -> DataFrame:
    """Materialize `df` and sample `size` rows, or all if there are fewer. Duplicate rows are sampled individually."""
    indexed = materialize_to_parquet(
        df.select(
            F.struct("*").alias("values"), F.monotonically_increasing_id().alias("row")
        )
    )
    sampled_ids = sample_keys(indexed.select("row"), indexed.count(), size)
    return indexed.join(F.broadcast(sampled_ids), "row", "semi").select("values.*")


def sample_keys(keys: DataFrame, n_keys: int, size: int) -> DataFrame:
    """Return the `size` keys with the lowest hashes. `keys` must contain `n_keys` distinct rows."""
    return (
        prefilter_keys(keys, n_keys, size)
        .orderBy(F.xxhash64(*keys.columns))
        .limit(size)
    )


def prefilter_keys(keys: DataFrame, n_keys: int, size: int) -> DataFrame:
    """Keep about 2 * `size` + 100 keys with the lowest hashes. The probability of fewer than `size` is below 1e-25."""
    hash_quantile = F.xxhash64(*keys.columns) / 2.0**64 + 0.5
    return keys.filter(hash_quantile * n_keys <= 2 * size + 100)
