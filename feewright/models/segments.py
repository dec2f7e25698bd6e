"""Cluster doctors into peer groups by their billed service mix."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from feewright.functions.flags import all_not_null, is_confirmed
from feewright.operators.ordering import build_skew_splitter
from feewright.storage.workspace import (
    prepare_skew_join_lookup,
    checkpoint_with_metrics,
    materialize_to_parquet,
)

_RESTARTS = 3


def payee_segments(
    ledger: DataFrame, segments: int = 6, min_visits: int = 10
) -> DataFrame:
    """Assign a `segment` to each payee with at least `min_visits` confirmed visits, using k-means on service shares.

    Every service type is a separate feature. The feature vectors are sparse, so rare types add little cost.
    """
    confirmed = ledger.filter(is_confirmed() & all_not_null("payee", "service_type"))
    counts = materialize_to_parquet(confirmed.groupBy("payee", "service_type").count())
    services, metrics = checkpoint_with_metrics(
        counts.select("service_type").distinct(), dimensions=F.count("*")
    )
    service_index = build_skew_splitter(services, [], ["service_type"]).number(
        services, "service_no"
    )
    payees = (
        counts.join(prepare_skew_join_lookup(service_index), "service_type")
        .groupBy("payee")
        .agg(
            F.expr("sum(count) AS visit_count"),
            F.expr("min(struct(-count, service_type)).service_type AS main_service"),
            F.expr(
                "sort_array(collect_list(struct(service_no - 1 AS dimension, count))) AS mix"
            ),
        )
    )
    shares = F.transform("mix.count", lambda count: count / F.col("visit_count"))
    features = payees.withColumn(
        "features",
        _sparse_vector(metrics["dimensions"], F.col("mix.dimension"), shares),
    )
    features, metrics = checkpoint_with_metrics(
        features.filter(F.col("visit_count") >= min_visits).drop("mix"),
        payees=F.count("*"),
    )
    output_columns = ["payee", "visit_count", "main_service", "segment"]
    if not metrics["payees"]:
        return features.withColumn("segment", F.lit(0)).select(output_columns)

    # The row solver also handles having fewer distinct feature vectors than clusters.
    k_means = KMeans(k=segments, tol=1e-3, solver="row", predictionCol="segment")
    models = [k_means.fit(features, {k_means.seed: seed}) for seed in range(_RESTARTS)]
    return (
        min(models, key=lambda model: model.summary.trainingCost)
        .transform(features)
        .select(output_columns)
    )


def _sparse_vector(size: int, indices: Column, values: Column) -> Column:
    """Build a sparse vector column. Spark has no built-in for this, so parse it from JSON to stay in the JVM."""
    fields = {
        "type": F.lit(0),
        "size": F.lit(size),
        "indices": indices,
        "values": values,
    }
    vector_struct = F.struct(*(field.alias(name) for name, field in fields.items()))
    return F.from_json(
        F.to_json(F.struct(vector_struct.alias("vector"))),
        StructType().add("vector", VectorUDT()),
    )["vector"]
