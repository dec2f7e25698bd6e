"""Skew-aware join of rows to their per-key counts, where one key may account for a large fraction of the rows.

Adaptive query execution can only split a skewed partition along map task boundaries. Duplicates compress so well that
one task may read nearly all of them, so hot keys bypass the shuffle instead.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_HOT_KEYS = 10_000


def skew_join_counts(
    df: DataFrame,
    counts: DataFrame,
    count_column: str,
    max_hot_keys: int = MAX_HOT_KEYS,
) -> DataFrame:
    """Inner join `df` to its per-key `counts`, using a broadcast join for hot keys.

    Both inputs should be materialized. `counts` has one row per key, with the key columns and `count_column`.
    A key is hot if it has more than 1 / `max_hot_keys` of all counted rows, so fewer than `max_hot_keys` keys are
    broadcast. Only rows with other keys are shuffled. Null keys never match.
    """
    join_keys = [name for name in counts.columns if name != count_column]
    total_rows = counts.agg(F.sum(count_column)).first()[0] or 0
    is_hot = F.col(count_column) > total_rows // max_hot_keys
    hot = F.broadcast(counts.filter(is_hot))
    return df.join(hot, join_keys).unionByName(
        df.join(hot, join_keys, "anti").join(counts.filter(~is_hot), join_keys)
    )
