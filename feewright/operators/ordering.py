"""Skew-tolerant row numbers, running totals, lag/lead and ordered concatenation.

A window function processes each group in a single task, and one payee may account for a third of the ledger.
`SkewSplitter` range-partitions such hot groups into slices by sort key. Slices are processed independently,
and one summary row per slice propagates counts and boundary values between them.

Split points come from a random sample of keys, as in a range sort. Sampling only affects how the work is
distributed: every row is processed, and any set of split points gives the same result. The split points are
literals in the query plan, so a task retried after executor loss sees the same slices. Without hot groups,
the plan is a plain window.
"""

import json
from collections import Counter
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Row, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from feewright.conventions import LIST_SEPARATOR
from feewright.storage.workspace import checkpoint_with_metrics

SLICE_ROWS_SETTING = "spark.feewright.sliceRows"
DEFAULT_SLICE_ROWS = 50_000
# Limits the keys collected to the driver and the broadcast summaries. Above it, slices grow in size, not number.
MAX_CUTS = 30_000
# A group is hot if at least this many of its keys are sampled.
HOT_DRAWS = 3

SLICE = "_slice"


@dataclass(frozen=True)
class SkewSplitter:
    """Splits hot groups, keyed by `group`, into contiguous slices sorted by `order`.

    The methods accept any deterministic DataFrame with those columns, such as an aggregate of the rows that
    the split points were sampled from. `order` must be unique within a group. The `_slice` column is kept in
    the output so that chained calls share one shuffle.
    """

    group: tuple[str, ...]
    order: tuple[str, ...]
    # Hashes of the hot groups, and their sorted split points (group and order keys) encoded as JSON.
    hot_groups: tuple[int, ...] = ()
    cuts: tuple[str, ...] = ()

    @property
    def has_hot_groups(self) -> bool:
        return bool(self.hot_groups)

    @property
    def is_hot(self) -> Column:
        """Whether a row belongs to a hot group."""
        if not self.hot_groups:
            return F.lit(False)
        return F.expr(
            f"{_group_hash_sql(self.group)} IN ({', '.join(map(str, self.hot_groups))})"
        )

    @property
    def keys(self) -> tuple[str, ...]:
        """The columns that identify one slice."""
        return (*self.group, SLICE) if self.hot_groups else self.group

    def cut(self, rows: DataFrame) -> DataFrame:
        """Add the `_slice` column: the number of split points below the row's key in a hot group, otherwise 0."""
        if SLICE in rows.columns:
            return rows
        if not self.cuts:
            return rows.withColumn(SLICE, F.lit(0))
        key_columns = [*self.group, *self.order]
        key_type = StructType([rows.schema[name] for name in key_columns]).toNullable()
        # Binary search with one projection per level, which keeps it within whole-stage codegen.
        rows = rows.withColumns(
            {
                "_key": F.struct(*key_columns).cast(key_type),
                SLICE: F.when(self.is_hot, 0),
            }
        )
        for level in reversed(range(len(self.cuts).bit_length())):
            pivots = F.lit(f"[{','.join(self.cuts[2**level - 1 :: 2 ** (level + 1)])}]")
            is_above_pivot = F.get(
                F.from_json(pivots, ArrayType(key_type)), SLICE
            ) < F.col("_key")
            rows = rows.withColumn(
                SLICE, F.expr(f"2 * {SLICE}") + F.when(is_above_pivot, 1).otherwise(0)
            )
        return rows.withColumn(SLICE, F.expr(f"coalesce({SLICE}, 0)")).drop("_key")

    def spread(self, rows: DataFrame) -> DataFrame:
        """Repartition by slice, so an aggregation that keeps `keys` and later windows need no further shuffle."""
        return self.cut(rows).repartition(*self.keys)

    def number(self, rows: DataFrame, name: str) -> DataFrame:
        """Add a 1-based row number within each group."""
        return self.running_totals(rows, **{name: F.lit(1)})

    def running_totals(self, rows: DataFrame, **measures: Column) -> DataFrame:
        """Add each measure's running total within its group, including the current row. Measures must be non-null."""
        rows = self.cut(rows)
        running_window = self._within_slice().rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        slice_results = rows.withColumns(
            {
                name: F.sum(value).over(running_window)
                for name, value in measures.items()
            }
        )
        if not self.has_hot_groups:
            return slice_results
        preceding_slices = self._across_slices().rowsBetween(
            Window.unboundedPreceding, -1
        )
        offsets = {
            f"_before_{name}": F.sum(F.sum(value)).over(preceding_slices)
            for name, value in measures.items()
        }
        totals = {
            name: (F.col(name) + F.coalesce(offset_column, F.lit(0))).cast(
                slice_results.schema[name].dataType
            )
            for name, offset_column in zip(measures, offsets, strict=True)
        }
        return (
            self._carry(rows, slice_results, offsets).withColumns(totals).drop(*offsets)
        )

    def previous(self, rows: DataFrame, name: str, value: Column) -> DataFrame:
        """Add `value` from the previous row (lag); null for the first row of a group."""
        return self._neighbour(rows, name, value, offset=1)

    def following(self, rows: DataFrame, name: str, value: Column) -> DataFrame:
        """Add `value` from the next row (lead); null for the last row of a group."""
        return self._neighbour(rows, name, value, offset=-1)

    def condense(
        self,
        rows: DataFrame,
        lists: Sequence[str],
        sums: Sequence[str],
        separator: str = LIST_SEPARATOR,
    ) -> DataFrame:
        """Pre-aggregate each slice of a hot group to one row before an aggregation using `ordered_concat_aggs`.

        The `lists` columns are concatenated and the `sums` columns summed, so the final aggregation gives the
        same result but only merges a few partial results. `order` must be a single column.
        """
        (order,) = self.order
        rows = rows.select(*self.group, order, *lists, *sums)
        if not self.has_hot_groups:
            return rows
        concat_aggs = ordered_concat_aggs(order, lists, separator)
        partial_results = (
            self.cut(rows.filter(self.is_hot))
            .groupBy(*self.keys)
            .agg(
                F.min(order).alias(order),
                *(
                    F.when(F.count(name) > 0, agg).alias(name)
                    for name, agg in concat_aggs.items()
                ),
                *(F.sum(name).alias(name) for name in sums),
            )
        )
        return rows.filter(~self.is_hot).unionByName(partial_results.drop(SLICE))

    def _neighbour(
        self, rows: DataFrame, name: str, value: Column, offset: int
    ) -> DataFrame:
        rows = self.cut(rows)
        if not self.has_hot_groups:
            return rows.withColumn(
                name, F.lag(value, offset).over(self._within_slice())
            )
        # Wrap in a struct to distinguish a null value from having no adjacent row in the slice.
        wrapped = F.struct(value.alias("value"))
        slice_results = rows.withColumn(
            name, F.lag(wrapped, offset).over(self._within_slice())
        )
        boundary_value = (F.max_by if offset > 0 else F.min_by)(
            wrapped, F.struct(*self.order)
        )
        joined = self._carry(
            rows,
            slice_results,
            {"_beyond": F.lag(boundary_value, offset).over(self._across_slices())},
        )
        return joined.withColumn(name, F.coalesce(name, "_beyond")["value"]).drop(
            "_beyond"
        )

    def _carry(
        self,
        rows: DataFrame,
        slice_results: DataFrame,
        summary_aggs: Mapping[str, Column],
    ) -> DataFrame:
        """Join one summary row per hot slice. There are at most 2 * `MAX_CUTS` of them, so they are broadcast."""
        key_aliases = [f"_of_{key}" for key in self.keys]
        summaries = (
            rows.filter(self.is_hot)
            .groupBy(*self.keys)
            .agg(*(value.alias(name) for name, value in summary_aggs.items()))
            .toDF(*key_aliases, *summary_aggs)
        )
        join_condition = F.expr(
            " AND ".join(f"{key} <=> _of_{key}" for key in self.keys)
        )
        return slice_results.join(F.broadcast(summaries), join_condition, "left").drop(
            *key_aliases
        )

    def _within_slice(self) -> WindowSpec:
        return Window.partitionBy(*self.keys).orderBy(*self.order)

    def _across_slices(self) -> WindowSpec:
        return Window.partitionBy(*self.group).orderBy(SLICE)


def build_skew_splitter(
    rows: DataFrame,
    group: Sequence[str],
    order: Sequence[str],
    weight: Column | None = None,
    size: int | None = None,
) -> SkewSplitter:
    """Find split points for the hot groups of `rows` in one sampling pass over the key columns.

    An empty `group` orders the whole input. `weight` is the number of ordinary rows that a row counts as. If the
    row count `size` is known and fits in one slice, no group can be hot, so sampling is skipped for grouped input.
    """
    if group and size is not None and size <= _get_rows_per_slice(rows):
        return build_noop_splitter(group, order)
    return build_skew_splitters(rows, [(group, order)], weight)[0]


def build_skew_splitters(
    rows: DataFrame,
    orderings: Sequence[tuple[Sequence[str], Sequence[str]]],
    weight: Column | None = None,
) -> list[SkewSplitter]:
    """Build one `SkewSplitter` for each (group, order) pair from a shared sampling pass."""
    columns = list(
        dict.fromkeys(name for group, order in orderings for name in (*group, *order))
    )
    keys = rows.select(
        *columns,
        (F.rand(seed=1) if weight is None else F.rand(seed=1) / weight).alias("_luck"),
    )
    sample_exprs = [
        *(_group_hash_sql(group) for group, _ in orderings),
        f"to_json(struct({', '.join(columns)}))",
    ]

    def collect_samples(candidates: DataFrame, limit: int) -> list[Row]:
        return (
            candidates.orderBy("_luck").limit(limit).selectExpr(*sample_exprs).collect()
        )

    # Candidates stay in shared storage and are downsampled to about MAX_CUTS before any are sent to the driver.
    sample_rate = 1 / _get_rows_per_slice(rows)
    candidates, metrics = checkpoint_with_metrics(
        keys.filter(F.col("_luck") < sample_rate), keys=F.count("*")
    )
    samples = []
    if metrics["keys"] >= HOT_DRAWS:
        samples = collect_samples(
            candidates.sample(min(1.0, MAX_CUTS / metrics["keys"]), seed=-1), MAX_CUTS
        )
    if len(samples) < HOT_DRAWS and not all(group for group, _ in orderings):
        # Always split a global ordering so that the whole input never runs in a single task.
        samples = collect_samples(keys, HOT_DRAWS)
    return [
        _build_splitter_from_samples(
            tuple(group), tuple(order), [(row[index], row[-1]) for row in samples]
        )
        for index, (group, order) in enumerate(orderings)
    ]


def build_noop_splitter(group: Sequence[str], order: Sequence[str]) -> SkewSplitter:
    """Build a splitter with no split points, skipping sampling for groups known to be of bounded size."""
    return SkewSplitter(tuple(group), tuple(order))


def ordered_concat_aggs(
    order: str, columns: Sequence[str], separator: str = LIST_SEPARATOR
) -> dict[str, Column]:
    """Return aggregates that concatenate each column's non-null values by ascending `order` (empty string if none).

    All columns share one buffer and one sort. Pass the input through `SkewSplitter.condense` first.
    """
    entries = F.sort_array(F.collect_list(F.struct(order, *columns)))
    return {name: F.array_join(entries[name], separator) for name in columns}


def _get_rows_per_slice(rows: DataFrame) -> int:
    return int(rows.sparkSession.conf.get(SLICE_ROWS_SETTING, str(DEFAULT_SLICE_ROWS)))


def _group_hash_sql(group: Sequence[str]) -> str:
    return f"xxhash64({', '.join(group)})" if group else "0"


def _build_splitter_from_samples(
    group: tuple[str, ...], order: tuple[str, ...], samples: list[tuple[int, str]]
) -> SkewSplitter:
    counts = Counter(group_hash for group_hash, _ in samples)
    hot_groups = {
        group_hash for group_hash, count in counts.items() if count >= HOT_DRAWS
    }

    def nulls_first_sort_key(key: str) -> tuple:
        values = json.loads(key, parse_float=Decimal)
        return tuple(
            (values.get(name) is not None, values.get(name))
            for name in (*group, *order)
        )

    split_points = {
        nulls_first_sort_key(key): key
        for group_hash, key in samples
        if group_hash in hot_groups
    }
    return SkewSplitter(
        group,
        order,
        tuple(sorted(hot_groups)),
        tuple(key for _, key in sorted(split_points.items())),
    )
