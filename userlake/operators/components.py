"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020).

In each iteration, every node picks as its parent the node with the lowest hash among itself and its
neighbours, and the graph is contracted to these parents. The graph shrinks by a constant factor in
expectation, so a chain of n nodes takes about log n iterations, each cheaper than the last.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from userlake.operators.skew import HotKeys, find_hot_keys, lookup
from userlake.session import materialize_table


def connected_components(edges: DataFrame) -> DataFrame:
    """Find the connected components of the undirected graph with edges ``(a, b)``.

    Returns ``node``, its ``component`` (the smallest node ID in the component) and the component's
    ``size``. Nodes with only self-loops are excluded. To avoid skew, rows for high-degree nodes and
    very large components are never shuffled by their shared key.
    """
    edges = _simplify_graph(edges)
    n_edges, levels = edges.count(), []
    while not levels or n_edges:
        # Reuse each seed for two iterations: a high-degree node takes the ID of its lowest-hash neighbour
        # in the first, and its remaining neighbours merge into it in the second.
        parents = _choose_parents(edges, seed=len(levels) // 2)
        levels.append((parents, 2 * n_edges))
        hot_keys = find_hot_keys(
            edges.select(F.explode(F.array("a", "b")).alias("node")),
            ["node"],
            2 * n_edges,
        )
        for endpoint in ("a", "b"):
            edges = _replace_by_parent(
                edges, endpoint, parents, HotKeys((endpoint,), hot_keys.hashes)
            )
        edges = _simplify_graph(edges)
        n_edges = edges.count()

    roots, max_nodes = levels.pop()
    for parents, max_nodes in reversed(levels):
        hot_keys = find_hot_keys(parents, ["parent"], max_nodes)
        # Materialize the lookup table if there are hot keys, because the skew join reads it twice.
        roots = _replace_by_parent(
            parents, "parent", materialize_table(roots) if hot_keys else roots, hot_keys
        )
    roots = materialize_table(roots)

    components = roots.groupBy("parent").agg(
        F.min("node").alias("component"), F.count("*").alias("size")
    )
    hot_roots = find_hot_keys(roots, ["parent"], max_nodes)
    return lookup(roots, components, ["parent"], hot=hot_roots).select(
        "node", "component", "size"
    )


def _simplify_graph(edges: DataFrame) -> DataFrame:
    """Remove self-loops and duplicate edges, and materialize the result."""
    filtered = edges.filter(F.col("a") != F.col("b"))
    return materialize_table(
        filtered.select(
            F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
        ).distinct()
    )


def _choose_parents(edges: DataFrame, seed: int) -> DataFrame:
    def hash_node(node_col: str) -> Column:
        return F.xxhash64(F.lit(seed), node_col)

    min_hash_node = F.when(hash_node("a") < hash_node("b"), F.col("a")).otherwise(
        F.col("b")
    )
    candidates = edges.select(
        F.explode(F.array("a", "b")).alias("node"), min_hash_node.alias("parent")
    )
    return materialize_table(
        candidates.groupBy("node").agg(
            F.min_by("parent", hash_node("parent")).alias("parent")
        )
    )


def _replace_by_parent(
    df: DataFrame, node_col: str, parents: DataFrame, hot_keys: HotKeys
) -> DataFrame:
    """Replace each node in ``node_col`` with its parent, if it has one."""
    mapping = parents.select(
        F.col("node").alias(node_col), F.col("parent").alias("_parent")
    )
    joined = lookup(df, mapping, [node_col], "left", hot_keys)
    return joined.withColumn(node_col, F.coalesce("_parent", node_col)).drop("_parent")
