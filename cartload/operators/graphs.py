"""Connected components and tree roots, computed in few iterations regardless of path length.

Each iteration is materialized to shared storage, so losing an executor costs at most one iteration.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartload.operators.joins import lookup
from cartload.session import materialize


def connected_components(id_pairs: DataFrame) -> DataFrame:
    """Return each linked `node` and its `component` (minimum id), given a two-column edge list.

    Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in
    MapReduce and Beyond" (2014), until every component is a star around its minimum node. The
    neighbours of a high-degree node are never collected: only their minimum is aggregated and
    joined back.
    """
    edges = materialize(
        id_pairs.toDF("a", "b")
        .filter("a != b")
        .select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low"))
        .distinct()
    )
    while True:
        endpoints = edges.selectExpr(
            "stack(2, high, 1, low, 0) AS (node, points_down)", "low AS component"
        )
        nodes = materialize(
            endpoints.groupBy("node").agg(
                F.min("component").alias("component"),
                F.expr("sum(points_down) > 0 AND count(*) > 1 AS unsettled"),
            )
        )
        if nodes.filter("unsettled").isEmpty():
            return nodes.select("node", "component")
        edges = materialize(_small_star(_large_star(edges, nodes)))


def _large_star(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = nodes.selectExpr("node AS low", "component")
    return (
        lookup(edges, min_neighbours, ["low"])
        .selectExpr("high", "component AS low")
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    min_neighbours = edges.groupBy("high").agg(F.min("low").alias("least"))
    return (
        lookup(edges, min_neighbours, ["high"])
        .selectExpr("if(low = least, high, low) AS high", "least AS low")
        .distinct()
    )


def find_roots(nodes: DataFrame, id_col: str, parent_col: str) -> DataFrame:
    """Find each node's root by following `parent_col` until it is null or matches no node.

    Ids must be unique. Returns the node id, `root` (the last known node's full row, as a struct)
    and `depth`, the distance to it. Both are null if the path runs into a cycle. Uses pointer
    jumping: each iteration joins an unresolved path to the path of the node it has reached,
    doubling its length.
    """
    is_unresolved = F.col("_next").isNotNull()
    paths = materialize(
        nodes.selectExpr(
            id_col, "struct(*) AS root", "0L AS depth", f"{parent_col} AS _next"
        )
    )
    unresolved_count = paths.filter(is_unresolved).count()
    resolved_dfs: list[DataFrame] = []
    while unresolved_count:
        ancestor_paths = reduce(DataFrame.union, resolved_dfs, paths).selectExpr(
            f"{id_col} AS _next", "struct(root, depth, _next) AS _onward"
        )
        extended = lookup(
            paths.filter(is_unresolved), ancestor_paths, ["_next"], "left"
        ).selectExpr(
            id_col,
            "coalesce(_onward.root, root) AS root",
            "depth + coalesce(_onward.depth + 1, 0) AS depth",
            "_onward._next AS _next",
        )
        resolved_dfs.append(paths.filter(~is_unresolved))
        paths = materialize(extended)
        previous_count = unresolved_count
        unresolved_count = paths.filter(is_unresolved).count()
        # Each iteration resolves the shortest acyclic path, so no progress means only cycles remain.
        if unresolved_count == previous_count:
            break
    return reduce(DataFrame.union, resolved_dfs, paths).select(
        id_col,
        *(
            F.when(~is_unresolved, F.col(column)).alias(column)
            for column in ("root", "depth")
        ),
    )
