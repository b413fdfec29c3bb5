"""Cycle-safe hierarchy traversal and connected components, for graphs of any depth.

Each iteration roughly doubles the distance covered, so the number of iterations is logarithmic in
the length of the longest path. The result of each iteration is materialized.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerclose.operators.generic.joins import join_aggregated, union_tables
from ledgerclose.sources.folders import materialize


def find_ancestors(
    tree: DataFrame, node_col: str, parent_col: str, partition_cols: Sequence[str] = ()
) -> DataFrame:
    """Return one row per node and ``ancestor``, counting each node as its own ancestor.

    A null or unknown parent ends the path. ``partition_cols`` identify independent trees.
    """
    # ``path`` holds the nodes visited so far going up the tree, and ``next`` is the next to visit.
    paths = tree.select(
        *partition_cols,
        node_col,
        F.array(node_col).alias("path"),
        F.col(parent_col).alias("next"),
    )
    while not paths.filter("next is not null").isEmpty():
        next_paths = paths.selectExpr(
            *partition_cols, f"{node_col} as next", "path as rest", "next as beyond"
        )
        has_cycle = F.arrays_overlap("path", "rest")
        paths = materialize(
            paths.join(next_paths, [*partition_cols, "next"], "left").select(
                *partition_cols,
                node_col,
                F.coalesce(F.array_union("path", "rest"), "path").alias("path"),
                F.when(~has_cycle, F.col("beyond")).alias("next"),
            )
        )
    return paths.select(*partition_cols, node_col, F.explode("path").alias("ancestor"))


def with_roots(df: DataFrame, node_col: str, parent_col: str) -> DataFrame:
    """Add each row's ``root`` node and its ``depth`` below that root.

    A root is a row whose parent is null or unknown. Both columns are null if the path leads into
    a cycle. Each iteration processes only the rows whose root is still unresolved.
    """
    columns = df.columns
    parents = df.selectExpr(
        f"{node_col} as {parent_col}", f"{parent_col} is null as parent_is_root"
    )
    roots = df.filter(F.isnull(parent_col)).selectExpr(
        *columns, f"{node_col} as root", "0L as depth", "true as arrived"
    )
    current = materialize(
        df.filter(F.isnotnull(parent_col))
        .join(parents, parent_col, "left")
        .selectExpr(
            *columns,
            f"if(parent_is_root is null, {node_col}, {parent_col}) as root",
            "if(parent_is_root is null, 0L, 1L) as depth",
            "coalesce(parent_is_root, true) as arrived",
        )
    )
    resolved, previous_count = roots, None
    while True:
        resolved = resolved.unionByName(current.filter("arrived"))
        unresolved = current.filter("not arrived")
        unresolved_count = unresolved.count()
        # The row nearest a root always resolves, so no progress means no remaining row has a root.
        if unresolved_count in (0, previous_count):
            break
        previous_count = unresolved_count
        next_hops = resolved.unionByName(unresolved).selectExpr(
            f"{node_col} as root",
            "root as beyond",
            "depth as further",
            "arrived as arrives",
        )
        current = materialize(
            unresolved.join(next_hops, "root").selectExpr(
                *columns,
                "beyond as root",
                "depth + further as depth",
                "arrives as arrived",
            )
        )
    return union_tables(resolved.drop("arrived"), unresolved.select(columns))


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of a two-column edge list with its component's minimum node, ``least``.

    This alternates the large-star and small-star steps of Kiveris et al., "Connected Components in
    MapReduce and Beyond" (2014), which never increase the number of edges. Self-loops are
    ignored.
    """
    src_col, dst_col = edges.columns
    # Direct each edge from the larger ``node`` to the smaller one, its candidate ``least``.
    edges = materialize(
        edges.select(
            F.greatest(src_col, dst_col).alias("node"),
            F.least(src_col, dst_col).alias("least"),
        )
        .filter("node != least")
        .distinct()
    )
    while not _has_converged(edges):
        edges = materialize(_small_star(materialize(_large_star(edges))))
    return edges.unionByName(edges.selectExpr("least as node", "least").distinct())


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("least").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace the smaller endpoint of each edge with that endpoint's minimum neighbour."""
    min_neighbours = _min_neighbours(edges).withColumnRenamed("node", "least")
    joined = join_aggregated(edges, min_neighbours, ["least"], "left")
    return joined.selectExpr("node", "coalesce(lowest, least) as least")


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all its smaller neighbours to the minimum of those neighbours."""
    joined = join_aggregated(edges, _min_neighbours(edges), ["node"])
    return joined.selectExpr(
        "if(least = lowest, node, least) as node", "lowest as least"
    ).distinct()


def _has_converged(edges: DataFrame) -> bool:
    """Return whether each node points to a single star centre or is one, with no outgoing edge."""
    return (
        edges.selectExpr("stack(2, node, true, least, false) as (node, points)")
        .groupBy("node")
        .agg(F.count_if("points").alias("outgoing"), F.count("*").alias("ends"))
        .filter("outgoing > 0 and ends > 1")
        .isEmpty()
    )
