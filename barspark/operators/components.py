"""Connected components by randomised contraction (Bögeholz, Brand and Todor, 2020)."""

from itertools import count

from pyspark.sql import DataFrame

from barspark.functions.columns import named_columns
from barspark.session import checkpoint_narrow, materialize_narrow


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Label each ``node`` with a representative node of its ``component``, given undirected edges ``a``-``b``.

    Each iteration contracts every node into the minimum of itself and its neighbours. Odd iterations
    order nodes by a freshly seeded hash, which shrinks any graph, including chains, by a constant
    fraction, so the iteration count is logarithmic. Even iterations order by node id, which contracts
    a star in one step if its centre has the smallest id. If ``nodes`` already has a ``component``
    column, the edges connect those components.
    """
    labels = nodes.selectExpr(
        "node", "component" if "component" in nodes.columns else "node AS component"
    )
    for seed in count():
        if edges.isEmpty():
            return labels
        adjacency = edges.selectExpr(
            "stack(4, a, a, a, b, b, a, b, b) AS (member, neighbour)"
        )
        min_neighbour_sql = (
            f"min(struct(xxhash64({seed}, neighbour), neighbour)).neighbour"
            if seed % 2
            else "min(neighbour)"
        )
        representatives = checkpoint_narrow(
            adjacency.groupBy("member").agg(*named_columns(leader=min_neighbour_sql))
        )
        edges = materialize_narrow(
            edges.join(representatives.toDF("a", "new_a"), "a")
            .join(representatives.toDF("b", "new_b"), "b")
            .where("new_a != new_b")
            .selectExpr("least(new_a, new_b) AS a", "greatest(new_a, new_b) AS b")
            .distinct()
        )
        labels = labels.join(
            representatives.toDF("component", "leader"), "component", "left"
        ).selectExpr("node", "coalesce(leader, component) AS component")
