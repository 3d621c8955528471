"""Iterative graph algorithms. Each iteration runs a few joins and materializes its result to truncate the lineage."""

from pyspark.sql import DataFrame

from tillhouse.functions import named
from tillhouse.operators.joins import skew_join
from tillhouse.sources.scratch import materialize


def connected_components(edges_df: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Label each ``node`` with its ``component``, the minimum id connected to it. The minimum node itself is omitted.

    This alternates the large-star and small-star steps of Kiveris et al., "Connected Components in MapReduce
    and Beyond" (2014). Neither step increases the edge count, and each iteration roughly halves a chain's length.
    """
    edges_df = materialize(
        edges_df.filter(f"{src_col} <> {dst_col}").selectExpr(
            f"greatest({src_col}, {dst_col}) AS high",
            f"least({src_col}, {dst_col}) AS low",
        )
    )
    while not _has_converged(edges_df):
        edges_df = materialize(_small_star(_large_star(edges_df)).distinct())
    return edges_df.selectExpr("high AS node", "low AS component")


def _lowest_neighbors(edges_df: DataFrame) -> DataFrame:
    return edges_df.groupBy("high").agg(*named(lowest="min(low)"))


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Replace the lower endpoint of each edge with that node's lowest neighbor, if it has a lower one."""
    lowest_df = _lowest_neighbors(edges_df).withColumnRenamed("high", "low")
    return skew_join(edges_df, lowest_df, "low", "left").selectExpr(
        "high", "coalesce(lowest, low) AS low"
    )


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and all its lower neighbors to the lowest of them."""
    return skew_join(edges_df, _lowest_neighbors(edges_df), "high").selectExpr(
        "IF(low = lowest, high, low) AS high", "lowest AS low"
    )


def _has_converged(edges_df: DataFrame) -> bool:
    """Return whether every node with an edge to a lower node has no other edge."""
    endpoints_df = edges_df.selectExpr(
        "stack(2, high, true, low, false) AS (node, is_high)"
    )
    nodes_df = endpoints_df.groupBy("node").agg(
        *named(is_unsettled="count(*) > 1 AND bool_or(is_high)")
    )
    return nodes_df.filter("is_unsettled").isEmpty()


def trace_to_root(nodes_df: DataFrame, node_col: str, parent_col: str) -> DataFrame:
    """Traverse each node's ancestors up to its root. ``node_col`` must be unique and non-null.

    ``link_status`` is rooted if the path ends at a node without a parent, orphaned if it ends at a parent that
    doesn't exist, and cyclic if it never ends. Rooted nodes also get ``root_id``, ``depth`` and ``id_path``.
    Each iteration doubles the distance covered (pointer jumping). If one resolves no nodes, only cyclic paths remain.
    """
    paths_df = nodes_df.selectExpr(
        f"{node_col} AS node",
        f"{parent_col} AS next",
        f"{node_col} AS top",
        "0 AS depth",
        f"CAST({node_col} AS STRING) AS path",
        f"IF({parent_col} IS NULL, 'rooted', NULL) AS status",
    )
    unresolved_count = paths_df.filter("status IS NULL").count()
    previous_count = None
    while unresolved_count not in (0, previous_count):
        paths_df = materialize(_extend_paths(paths_df))
        unresolved_count, previous_count = (
            paths_df.filter("status IS NULL").count(),
            unresolved_count,
        )
    return paths_df.selectExpr(
        f"node AS {node_col}",
        "coalesce(status, 'cyclic') AS link_status",
        "IF(status = 'rooted', top, NULL) AS root_id",
        "IF(status = 'rooted', depth, NULL) AS depth",
        "IF(status = 'rooted', path, NULL) AS id_path",
    )


def _extend_paths(paths_df: DataFrame) -> DataFrame:
    """Extend each path with the path of its ``next`` node. Resolved paths have a null ``next``."""
    ancestors_df = paths_df.selectExpr("node AS next", "struct(*) AS above")
    return skew_join(paths_df, ancestors_df, "next", "left").selectExpr(
        "node",
        "above.next AS next",
        "coalesce(above.top, top) AS top",
        "depth + coalesce(above.depth + 1, 0) AS depth",
        "concat_ws('/', above.path, path) AS path",
        "coalesce(status, IF(above IS NULL, 'orphaned', above.status)) AS status",
    )
