"""Find tree roots and connected components in a logarithmic number of iterations.

Each iteration is materialized to shared scratch storage. This truncates the query plan and limits
recomputation after an executor failure to part of a single iteration.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if

from smeltery.operators.skew import can_broadcast, lookup_join
from smeltery.session import materialize
from smeltery.sources.files import WriteResult

# Broadcast joins need no shuffle, so each iteration takes several hops when the lookup table can be broadcast.
BROADCAST_HOPS = 7


def MAX_BROADCAST_HOPS(links: WriteResult) -> WriteResult:
    """Add each node's ``root`` and ``depth`` to the ``(node, parent)`` links of a forest.

    Uses pointer jumping: each hop replaces a node's highest known ancestor with that ancestor's own,
    so every iteration at least doubles the distance covered.
    """
    ancestors = links.rows.selectExpr(
        "node", "parent", "parent AS root", "1 AS depth", "false AS at_root"
    )
    while True:
        ancestor_lookup = ancestors.selectExpr(
            "node AS root", "struct(root, depth, at_root) AS above"
        )
        active = ancestors.filter("NOT at_root")
        for _ in range(BROADCAST_HOPS if can_broadcast(links.count) else 1):
            active = lookup_join(
                active, ancestor_lookup, ["root"], "node", links.count, "left"
            ).selectExpr(
                "node",
                "parent",
                "coalesce(above.root, root) AS root",
                "depth + coalesce(above.depth, 0) AS depth",
                "coalesce(above.at_root, true) AS at_root",
            )
        result = materialize(
            active.union(ancestors.filter("at_root")),
            "roots",
            settled=count_if("at_root"),
        )
        if result.metrics["settled"] == result.count:
            return result
        ancestors = result.rows


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``(node, root)`` for the nodes of ``(a, b)`` edges, where ``root`` is the component's smallest node.

    Root nodes have no row of their own. Each iteration links every node to its smallest neighbour, if smaller
    than itself, and contracts the resulting trees to their roots. This at least halves the node count every
    two iterations.
    """
    root_mappings: list[DataFrame] = []
    while (remaining_edges := materialize(_deduplicate_edges(edges), "edges")).count:
        links = remaining_edges.rows.groupBy(col("a").alias("node")).agg(
            F.min("b").alias("parent")
        )
        roots = MAX_BROADCAST_HOPS(materialize(links, "links"))
        edges = _replace_with_roots(
            _replace_with_roots(remaining_edges.rows, "a", "b", roots), "b", "a", roots
        )
        if root_mappings:
            remapped = _replace_with_roots(
                reduce(DataFrame.union, root_mappings), "root", "node", roots
            )
            root_mappings = [materialize(remapped, "components").rows]
        root_mappings.append(roots.rows.select("node", "root"))
    return reduce(
        DataFrame.union, root_mappings, remaining_edges.rows.toDF("node", "root")
    )


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    return (
        edges.filter("a <> b")
        .selectExpr("greatest(a, b) AS a", "least(a, b) AS b")
        .distinct()
    )


def _replace_with_roots(
    df: DataFrame, column: str, salt_column: str, roots: WriteResult
) -> DataFrame:
    """Replace each node in ``column`` with its root, leaving unmatched nodes unchanged."""
    lookup = roots.rows.select("node", "root").toDF(column, "_root")
    joined = lookup_join(df, lookup, [column], salt_column, roots.count, "left")
    return joined.withColumn(column, coalesce("_root", column)).drop("_root")
