"""Root resolution and connected components for linked records, using a logarithmic number of joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.operators.keyed import join_lookup, union_all
from quayside.runtime import materialize


def resolve_roots(edges_df: DataFrame) -> DataFrame:
    """Follow edges from ``node`` to ``parent`` to find each node's root. A parent with no edge of its own is a root.

    Returns ``node``, ``root`` and ``depth`` per edge; the last two are null for nodes in or below a cycle.
    Uses pointer jumping: each iteration doubles the distance covered. If an iteration resolves no node, all
    remaining nodes are in or below a cycle.
    """
    unresolved_df = materialize(
        edges_df.selectExpr("node", "parent AS top", "1L AS depth", "false AS settled")
    )
    resolved_dfs: list[DataFrame] = []
    while True:
        hops_df = union_all([unresolved_df, *resolved_dfs]).selectExpr(
            "node AS top", "struct(top, depth, settled) AS hop"
        )
        advanced_df = materialize(
            join_lookup(unresolved_df, hops_df, ["top"], "left").selectExpr(
                "node",
                "coalesce(hop.top, top) AS top",
                "depth + coalesce(hop.depth, 0) AS depth",
                "coalesce(hop.settled, true) AS settled",
            )
        )
        resolved_dfs.append(advanced_df.filter("settled"))
        unresolved_df = advanced_df.filter("NOT settled")
        if unresolved_df.isEmpty() or resolved_dfs[-1].isEmpty():
            return union_all([unresolved_df.select("node"), *resolved_dfs]).selectExpr(
                "node", "top AS root", "depth"
            )


def connected_components(memberships_df: DataFrame) -> DataFrame:
    """Find the components of nodes connected through shared tokens, given (``node``, ``token``) rows.

    Returns ``node`` and ``root``, the smallest node in its component, for every node except the roots themselves.
    Nodes that share a token are linked only to the smallest of them, never pairwise. Each iteration attaches every
    node to its smallest neighbor and contracts the resulting trees, until no edges remain.
    """
    min_nodes_df = memberships_df.groupBy("token").agg(F.min("node").alias("low"))
    edges_df = join_lookup(memberships_df, min_nodes_df, ["token"]).selectExpr(
        "node AS high", "low"
    )
    roots_df = edges_df.selectExpr("high AS node", "low AS root").filter(F.lit(False))
    while True:
        edges_df = materialize(edges_df.filter("high <> low").distinct())
        if edges_df.isEmpty():
            return roots_df
        parents_df = edges_df.groupBy(F.col("high").alias("node")).agg(
            F.min("low").alias("parent")
        )
        new_roots_df = resolve_roots(parents_df).drop("depth")
        roots_df = materialize(
            _replace_with_roots(roots_df, "root", new_roots_df).unionByName(
                new_roots_df
            )
        )
        edges_df = _replace_with_roots(
            _replace_with_roots(edges_df, "high", new_roots_df), "low", new_roots_df
        ).selectExpr("greatest(high, low) AS high", "least(high, low) AS low")


def _replace_with_roots(df: DataFrame, column: str, roots_df: DataFrame) -> DataFrame:
    """Replace each node in ``column`` with its root, if it has one."""
    joined_df = join_lookup(
        df,
        roots_df.selectExpr(f"node AS {column}", "root AS _target"),
        [column],
        "left",
    )
    return joined_df.withColumn(column, F.coalesce("_target", column)).drop("_target")
