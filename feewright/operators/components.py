"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020).

Each iteration maps every node to the node with the lowest hash among itself and its neighbours. This shrinks
any graph by a constant factor, so even a long chain converges in a logarithmic number of iterations.
High-degree nodes are handled by ordinary partial aggregation.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feewright.storage.workspace import prepare_skew_join_lookup, materialize_to_parquet


def connected_components(edges: DataFrame) -> DataFrame:
    """Return the `component` of each `node` that is connected to another node.

    `edges` must have two columns of the same type; edges with a null endpoint are ignored. Each component
    is identified by one of its nodes.
    """
    edges = _normalize_edges(edges)
    mappings: list[DataFrame] = []
    while not edges.isEmpty():
        mappings.append(
            prepare_skew_join_lookup(_choose_representatives(edges, seed=len(mappings)))
        )
        contracted = edges.join(mappings[-1].toDF("a", "new_a"), "a").join(
            mappings[-1].toDF("b", "new_b"), "b"
        )
        edges = _normalize_edges(contracted.select("new_a", "new_b"))
    labels = (mappings.pop() if mappings else edges).toDF("node", "component")
    for mapping in reversed(mappings):
        labels = mapping.join(
            labels.toDF("representative", "component"), "representative", "left"
        )
        labels = labels.selectExpr(
            "node", "coalesce(component, representative) AS component"
        )
    return labels


def _normalize_edges(edges: DataFrame) -> DataFrame:
    return materialize_to_parquet(
        edges.toDF("a", "b")
        .filter("a != b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )


def _choose_representatives(edges: DataFrame, seed: int) -> DataFrame:
    neighbours = edges.selectExpr("stack(2, a, b, b, a) AS (node, other)")
    min_neighbours = neighbours.groupBy("node").agg(
        F.expr(f"min_by(other, xxhash64({seed}, other)) AS other")
    )
    return min_neighbours.selectExpr(
        "node",
        f"IF(xxhash64({seed}, other) < xxhash64({seed}, node), other, node) AS representative",
    )
