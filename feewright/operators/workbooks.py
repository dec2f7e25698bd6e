"""Compare uploaded workbooks by the visits they contain."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feewright.conventions import VISIT_HEADERS
from feewright.functions.flags import all_not_null, is_payable
from feewright.functions.money import sum_amount, multiply_fee
from feewright.operators.ledger import parse_dates
from feewright.operators.ordering import build_skew_splitter
from feewright.schema import VISIT_KEY_COLUMNS
from feewright.storage.workspace import prepare_skew_join_lookup, pin


def diff_versions(workbooks: DataFrame, rows: DataFrame) -> DataFrame:
    """Count the visit `rows` kept, added and removed between consecutive `workbooks` with the same path.

    Rows are compared by content as a multiset, so an edited row counts as one removal and one addition.
    """
    workbooks = workbooks.select("workbook_id", "path")
    version_pairs = build_skew_splitter(workbooks, ["path"], ["workbook_id"]).previous(
        workbooks, "previous_id", F.col("workbook_id")
    )
    version_pairs = pin(
        version_pairs.filter("previous_id IS NOT NULL").select(
            "workbook_id", "previous_id", "path"
        )
    )
    unpivot_expr = (
        "stack(2, workbook_id, true, previous_id, false) AS (workbook_id, is_new)"
    )
    pair_members = version_pairs.selectExpr("workbook_id AS step", unpivot_expr)
    counts = (
        rows.join(pair_members, "workbook_id")
        .groupBy("step", *VISIT_HEADERS.values())
        .agg(
            F.expr("count_if(is_new) AS now"), F.expr("count_if(NOT is_new) AS before")
        )
    )
    changes = counts.groupBy(F.col("step").alias("workbook_id")).agg(
        F.expr("sum(least(now, before)) AS rows_kept"),
        F.expr("sum(greatest(now - before, 0)) AS rows_added"),
        F.expr("sum(greatest(before - now, 0)) AS rows_removed"),
        sum_amount(
            multiply_fee("fee", F.expr("now - before")), where=is_payable()
        ).alias("payable_change"),
    )
    return version_pairs.join(changes, "workbook_id", "left").fillna(0)


def find_overlaps(rows: DataFrame) -> DataFrame:
    """Return all workbook pairs that share at least half of the smaller workbook's distinct visits."""
    visit_hash = F.sha2(F.to_json(F.struct(*VISIT_KEY_COLUMNS)), 256)
    valid_rows = parse_dates(rows).filter(all_not_null(*VISIT_KEY_COLUMNS))
    # The size of each collected set is bounded by the worksheet row limit.
    visit_sets = valid_rows.groupBy("workbook_id").agg(
        F.sort_array(F.collect_set(visit_hash)).alias("visits")
    )
    visit_sets = pin(
        visit_sets.withColumn("content", F.sha2(F.concat_ws("", "visits"), 256))
    )

    # Deduplicate workbooks by content hash and compare only the first copy of each.
    sizes = prepare_skew_join_lookup(
        visit_sets.selectExpr("workbook_id", "content", "bigint(size(visits)) AS size")
    )
    canonical_ids = prepare_skew_join_lookup(
        sizes.groupBy("content").agg(F.min("workbook_id").alias("original"))
    )
    workbooks = pin(sizes.join(canonical_ids, "content"))
    canonical_workbooks = workbooks.filter("workbook_id = original").select(
        "workbook_id", "size"
    )
    # Force a sort-merge join: Spark sizes an array as one value and would broadcast every visit through the driver.
    distinct_sets = visit_sets.hint("merge").join(canonical_workbooks, "workbook_id")
    visits = distinct_sets.select(
        "workbook_id", F.explode("visits").alias("visit"), "size"
    )
    pairs = _shared_halves(visits).union(
        canonical_workbooks.select("workbook_id", "workbook_id", "size")
    )

    for side in ("small", "large"):
        pairs = pairs.join(
            workbooks.selectExpr(
                f"original AS {side}", f"struct(workbook_id, size) AS {side}_copy"
            ),
            side,
        )
    ordered_pairs = pairs.filter(
        "small != large OR small_copy < large_copy"
    ).selectExpr(
        "least(small_copy, large_copy) AS a",
        "greatest(small_copy, large_copy) AS b",
        "shared_visits",
    )
    return ordered_pairs.selectExpr(
        "a.workbook_id AS workbook_a",
        "b.workbook_id AS workbook_b",
        "a.size AS visits_a",
        "b.size AS visits_b",
        "shared_visits",
    )


def _shared_halves(visits: DataFrame) -> DataFrame:
    """Find pairs that share at least half of the smaller set, using a set similarity join with prefix filtering.

    Candidate generation skips each workbook's most frequent visits, just under half of its set. A qualifying pair
    must share one of the rest, so none is missed, and high-frequency visits do not cause a join explosion.
    """
    frequencies = prepare_skew_join_lookup(
        visits.groupBy("visit").agg(F.count("*").alias("holders")).filter("holders > 1")
    )
    frequency_window = Window.partitionBy("workbook_id").orderBy(
        F.desc("holders"), "visit"
    )
    is_rare = 2 * F.row_number().over(frequency_window) >= F.col("size")
    shared = pin(visits.join(frequencies, "visit").withColumn("is_rare", is_rare))

    small = shared.selectExpr(
        "visit", "is_rare", "workbook_id AS small", "size AS small_size"
    )
    large = shared.selectExpr("visit", "workbook_id AS large", "size AS large_size")
    candidates = (
        small.filter("is_rare")
        .join(large, "visit")
        .filter("small_size < large_size OR small_size = large_size AND small < large")
        .groupBy("small", "large", "small_size")
        .agg(F.count("*").alias("shared"))
    )
    candidates = pin(candidates)
    frequent_visits = small.filter("NOT is_rare").select("small", "visit")
    frequent_matches = candidates.join(frequent_visits, "small").join(
        large, ["large", "visit"], "left_semi"
    )
    return (
        candidates.unionByName(
            frequent_matches.withColumn("shared", F.lit(1)).drop("visit")
        )
        .groupBy("small", "large", "small_size")
        .agg(F.sum("shared").alias("shared_visits"))
        .filter("2 * shared_visits >= small_size")
        .drop("small_size")
    )
