import itertools
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from feewright.operators import ordering
from feewright.operators.ordering import SLICE, ordered_concat_aggs, build_skew_splitter
from tests.support.compare import assert_rows_equal


@pytest.fixture(scope="module")
def items():
    """Generate skewed rows with two hot keys (one null) and many small groups. The sort key is (word, place)."""
    rng = random.Random(1)
    return [
        (
            rng.choice(["hot", None, f"g{rng.randrange(60)}"]),
            rng.choice([None, "a", "é", "😀", "ｚ"]),
            position,
            value,
        )
        for position, value in enumerate(rng.choices([None, -3, 0, 5], k=900))
    ]


@pytest.fixture
def rows(spark, items):
    return spark.createDataFrame(
        items, "team string, word string, place long, value long"
    )


def group_by_key(items):
    sorted_items = sorted(
        items, key=lambda item: (item[0] or "", item[1] or "", item[2])
    )
    return [
        list(group)
        for _, group in itertools.groupby(sorted_items, lambda item: item[0])
    ]


def test_sliced_windows_match_unsliced_windows(rows, items, tiny_slices):
    splitter = build_skew_splitter(rows, ["team"], ["word", "place"])
    result = splitter.running_totals(
        splitter.number(rows, "number"), total=F.coalesce("value", F.lit(0))
    )
    result = splitter.following(
        splitter.previous(result, "before", F.col("value")), "after", F.col("value")
    )

    expected = []
    for group in group_by_key(items):
        values = [None, *(item[3] for item in group), None]
        for n, item in enumerate(group, start=1):
            expected.append(
                (
                    *item,
                    n,
                    sum(filter(None, values[: n + 1])),
                    values[n - 1],
                    values[n + 1],
                )
            )
    assert splitter.has_hot_groups
    assert_rows_equal(result.drop(SLICE), expected)


def test_hot_key_is_split_into_small_slices(rows, tiny_slices):
    sliced = (
        build_skew_splitter(rows, ["team"], ["word", "place"])
        .cut(rows)
        .filter("team = 'hot'")
    )
    slice_sizes = Counter(row[SLICE] for row in sliced.collect())
    assert max(slice_sizes.values()) < slice_sizes.total() / 4


def test_split_point_limit_does_not_change_results(
    rows, items, tiny_slices, monkeypatch
):
    monkeypatch.setattr(ordering, "MAX_CUTS", 5)
    numbered = build_skew_splitter(rows, [], ["place"]).number(
        rows.repartition(5), "number"
    )
    assert numbered.select(SLICE).distinct().count() <= 6
    assert_rows_equal(
        numbered.select("place", "number"), [(n, n + 1) for n in range(len(items))]
    )


@pytest.mark.parametrize(("size", "partitions"), [(20_000, 4), (400_000, 40)])
def test_keys_sent_to_driver_are_bounded_regardless_of_input_size(
    spark, tiny_slices, monkeypatch, size, partitions
):
    df = spark.range(size, numPartitions=partitions)
    candidate_counts = []
    original_order_by = type(df).orderBy

    def order_by_spy(candidates, *columns):
        candidate_counts.append(candidates.count())
        return original_order_by(candidates, *columns)

    monkeypatch.setattr(ordering, "MAX_CUTS", 200)
    monkeypatch.setattr(type(df), "orderBy", order_by_spy)
    assert (
        150
        < len(build_skew_splitter(df, [], ["id"]).cuts)
        <= sum(candidate_counts)
        < 260
    )


def test_high_weight_rows_get_separate_slices(spark):
    df = spark.range(20)
    splitter = build_skew_splitter(
        df, [], ["id"], weight=F.lit(ordering.DEFAULT_SLICE_ROWS)
    )
    assert splitter.cut(df).select(SLICE).distinct().count() == 20


def test_pre_aggregation_preserves_list_contents_and_order(rows, items, tiny_slices):
    pre_aggregated = build_skew_splitter(rows, ["team"], ["place"]).condense(
        rows, lists=["word"], sums=["value"]
    )
    result = pre_aggregated.groupBy("team").agg(
        ordered_concat_aggs("place", ["word"])["word"]
    )
    teams = {item[0] for item in items}
    assert (
        pre_aggregated.filter("team = 'hot'").count()
        < rows.filter("team = 'hot'").count() / 4
    )
    assert_rows_equal(
        result,
        [
            (team, ", ".join(word for key, word, *_ in items if key == team and word))
            for team in teams
        ],
    )
