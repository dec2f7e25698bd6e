import pytest
from pyspark.sql import functions as F

from feewright.llm.sampling import prefilter_keys, sample_keys, sample_rows
from tests.llm.support import create_df


@pytest.mark.parametrize("n_keys", [0, 30, 10_000, 1_000_000])
def test_samples_lowest_hashes_from_bounded_candidate_set(spark, n_keys):
    keys_df = spark.range(n_keys)
    assert sample_keys(keys_df, n_keys, 50).collect() == keys_df.orderBy(
        F.xxhash64("id")
    ).take(50)
    assert prefilter_keys(keys_df, n_keys, 50).count() < 300


@pytest.mark.parametrize(("n_rows", "drawn"), [(0, 0), (3, 3), (2000, 20)])
def test_samples_duplicate_null_rows_independently(spark, n_rows, drawn):
    df = create_df(spark, [(None, None)] * n_rows)
    sample_df = sample_rows(df, 20)
    assert sample_df.columns == df.columns and sample_df.collect() == df.take(drawn)
