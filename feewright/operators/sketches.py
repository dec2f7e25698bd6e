"""Approximate aggregations using mergeable sketches, computed in a single pass with fixed memory per group."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feewright.functions.dates import format_month
from feewright.functions.flags import all_not_null, is_payable
from feewright.schema import FEE

QUANTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75, "p99": 0.99}

# 2^14 registers give a standard error of 0.8%.
_HLL_BITS = 14
# Gives a rank error of about 0.04%.
_KLL_SIZE = 8_000
# Tracking this many items per potential heavy hitter keeps the count error below a fifth of the threshold.
_TRACKED_ITEMS_PER_HEAVY_HITTER = 15
# Spark's maximum size for a frequent-items sketch.
_MAX_TRACKED_ITEMS = 1_000_000
_MERGE_BUCKETS = 512


def build_monthly_participant_sketches(ledger: DataFrame) -> DataFrame:
    """Return the exact visit count and a HyperLogLog sketch of participants for each study and month."""
    visits = ledger.filter(all_not_null("study", "participant_id", "performed_on"))
    monthly = visits.groupBy("study", format_month().alias("service_month"))
    # Hash the IDs first because the sketch ignores empty strings.
    sketch = F.hll_sketch_agg(F.xxhash64("participant_id"), _HLL_BITS)
    return monthly.agg(F.count("*").alias("visit_count"), sketch.alias("sketch"))


def estimate_participant_counts(sketches: DataFrame) -> DataFrame:
    """Merge the monthly sketches to estimate monthly, yearly and all-time distinct participants per study."""
    period = "explode(array(service_month, left(service_month, 4), 'all')) AS period"
    participants = F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias(
        "participants"
    )
    periods = sketches.selectExpr("*", period).groupBy("study", "period")
    return periods.agg(F.sum("visit_count").alias("visit_count"), participants)


def estimate_fee_quantiles(ledger: DataFrame) -> DataFrame:
    """Estimate the fee `QUANTILES` for each service type and year, using a KLL sketch over integer cents."""
    keys = ["service_type", "service_year"]
    fees = ledger.filter(
        all_not_null("service_type", "performed_on") & (F.col("fee") > 0)
    )
    partial_sketches = (
        fees.withColumns(
            {"service_year": F.year("performed_on"), "lane": _merge_bucket()}
        )
        .groupBy(*keys, "lane")
        .agg(
            F.min("fee").alias("min_fee"),
            F.max("fee").alias("max_fee"),
            F.kll_sketch_agg_bigint(F.expr("bigint(fee * 100)"), _KLL_SIZE).alias(
                "sketch"
            ),
        )
    )
    merged_sketches = partial_sketches.groupBy(keys).agg(
        F.min("min_fee").alias("min_fee"),
        F.max("max_fee").alias("max_fee"),
        F.kll_merge_agg_bigint("sketch", _KLL_SIZE).alias("sketch"),
    )
    quantiles = (
        f"CAST(kll_sketch_get_quantile_bigint(sketch, {rank}D) * 0.01 AS {FEE}) AS {name}"
        for name, rank in QUANTILES.items()
    )
    visit_count = "kll_sketch_get_n_bigint(sketch) AS visit_count"
    return merged_sketches.selectExpr(
        *keys, visit_count, "min_fee", *quantiles, "max_fee"
    )


def find_heavy_hitter_payees(ledger: DataFrame, min_share: float = 0.0015) -> DataFrame:
    """Find payees whose estimated share of payable visits is at least `min_share`, using a frequent-items sketch."""
    if not _TRACKED_ITEMS_PER_HEAVY_HITTER / _MAX_TRACKED_ITEMS <= min_share <= 1:
        raise ValueError(
            f"a sketch can find shares from {_TRACKED_ITEMS_PER_HEAVY_HITTER / _MAX_TRACKED_ITEMS:f} to 1, not {min_share}"
        )
    sketch_size = round(_TRACKED_ITEMS_PER_HEAVY_HITTER / min_share)
    partial_sketches = (
        ledger.filter(is_payable() & F.isnotnull("payee"))
        .withColumn("lane", _merge_bucket())
        .groupBy("lane")
        .agg(
            F.count("*").alias("visits"),
            F.expr(f"approx_top_k_accumulate(payee, {sketch_size}) AS sketch"),
        )
    )
    # Group by a constant so that empty input yields no rows; the merge cannot produce an empty sketch.
    merged_sketch = partial_sketches.groupBy(F.lit("all")).agg(
        F.sum("visits").alias("total_rows"),
        F.expr(f"approx_top_k_combine(sketch, {sketch_size}) AS sketch"),
    )
    # At most 1 / min_share payees can reach the threshold; fetch twice as many to allow for estimation error.
    top_k = f"approx_top_k_estimate(sketch, {int(2 / min_share)})"
    candidates = merged_sketch.selectExpr(
        f"inline({top_k}) AS (payee, estimated_rows)", "total_rows"
    )
    return candidates.filter(F.col("estimated_rows") >= min_share * F.col("total_rows"))


def _merge_bucket() -> Column:
    """Return the bucket key for a two-stage merge, so that no single task merges the sketches of every partition."""
    return F.spark_partition_id() % _MERGE_BUCKETS
