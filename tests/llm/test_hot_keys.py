import pytest
from pyspark.sql import functions as F

from feewright.llm.hot_keys import skew_join_counts
from feewright.session import session_settings
from tests.support.compare import assert_rows_equal


@pytest.fixture
def rows(spark):
    """Return a skewed DataFrame where a third of the rows have key 0 and some have a null key."""
    return spark.range(0, 3000, 1, 10).selectExpr(
        "id", "IF(id % 3 = 0, 0, nullif(id % 500, 7)) AS key"
    )


@pytest.mark.parametrize("max_hot_keys", [1, 10, 10_000])
def test_skew_join_matches_inner_join_for_any_hot_key_limit(rows, max_hot_keys):
    counts = rows.filter("key != 8").groupBy("key").count()
    assert_rows_equal(
        skew_join_counts(rows, counts, "count", max_hot_keys),
        rows.join(counts, "key").collect(),
    )


def test_hot_key_rows_stay_in_their_input_partitions(spark, rows):
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        joined = skew_join_counts(rows, rows.groupBy("key").count(), "count", 10)
        key_partitions = joined.select("key", F.spark_partition_id()).collect()
    assert len({partition_id for key, partition_id in key_partitions if key == 0}) == 10
