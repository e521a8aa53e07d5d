"""Graph traversals implemented as iterative joins, with a reliable checkpoint after each iteration.

Both sides of every join are materialized, so adaptive query execution (AQE) can broadcast a side
that turns out to be small and split the skewed partition of a high-degree node.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, min_by, struct, when, xxhash64

from gridtriage.operators.reshape import explode_variants, union_by_name
from gridtriage.sources.workspace import checkpoint


def connected_components(edges: DataFrame) -> DataFrame:
    """Return (node, component) for every node on an edge (a, b), ignoring self-loops.

    `component` is a representative node of the component. Uses randomized contraction until no
    edges remain: each node merges into the node with the lowest hash among itself and its
    neighbours. Each iteration is expected to eliminate a constant fraction of the nodes, so even a
    long chain takes O(log n) iterations
    (Bögeholz, Brand and Todor, "In-database connected component analysis", 2020).
    """
    a, b = col("a"), col("b")
    symmetric_edges = edges.select(
        explode_variants([{"a": a, "b": b}, {"a": b, "b": a}])
    )
    remaining_edges = checkpoint(symmetric_edges.filter(a != b))
    contractions = []
    while not remaining_edges.isEmpty():
        leaders = checkpoint(_elect_leaders(remaining_edges, seed=len(contractions)))
        contractions.append(leaders)
        remaining_edges = checkpoint(
            remaining_edges.join(leaders.toDF("a", "leader_a"), "a")
            .join(leaders.toDF("b", "leader_b"), "b")
            .select(col("leader_a").alias("a"), col("leader_b").alias("b"))
            .filter(a != b)
            .distinct()
        )

    # Propagate labels back from the smallest graph, so only the last join is as large as the input.
    components = remaining_edges.toDF("node", "component").limit(0)
    for leaders in reversed(contractions):
        components = leaders.join(
            components.toDF("leader", "component"), "leader", "left"
        ).select("node", coalesce("component", "leader").alias("component"))
    return components


def find_nearest_origin(origins: DataFrame, edges: DataFrame) -> DataFrame:
    """Return (node, distance, origin) for every node reachable from `origins` over edges (a -> b).

    `origins` has a single column of nodes. `origin` is the nearest one, with ties broken by the
    smallest value. Each iteration propagates newly improved distances along edges and shortcuts.
    Shortcuts are built by pointer jumping: every node picks one predecessor, and each iteration
    adds shortcuts twice as long along those pointers, so a chain takes O(log n) iterations. Every
    shortcut corresponds to a real path, so distances stay exact.
    """
    edges = checkpoint(edges.select("a", "b").distinct())
    edge_count = edges.count()
    weighted_edges = [edges.withColumn("length", lit(1))]
    shortcuts = edges.groupBy("b").agg(F.min("a").alias("a")).select("a", "b")
    length = 1

    initial_state = {"distance": lit(0), "origin": col("node"), "improved": lit(True)}
    distances = checkpoint(origins.toDF("node").distinct().withColumns(initial_state))
    while not (frontier := distances.filter("improved")).isEmpty():
        candidates = (
            union_by_name(weighted_edges)
            .join(frontier.withColumnRenamed("node", "a"), "a")
            .withColumns(
                {"node": col("b"), "distance": col("distance") + col("length")}
            )
        )
        distances = checkpoint(
            union_by_name([distances.withColumn("improved", lit(False)), candidates])
            .groupBy("node")
            .agg(F.min(struct(*initial_state)).alias("best"))
            .select("node", "best.*")
        )
        if 2 * length <= edge_count and not shortcuts.isEmpty():
            doubled = shortcuts.toDF("a", "via").join(shortcuts.toDF("via", "b"), "via")
            shortcuts = checkpoint(doubled.select("a", "b"))
            length = 2 * length
            weighted_edges.append(shortcuts.withColumn("length", lit(length)))
    return distances.drop("improved")


def _elect_leaders(edges: DataFrame, seed: int) -> DataFrame:
    def hash_node(node_col: str):
        return xxhash64(lit(seed), node_col)

    min_hash_neighbour = edges.groupBy("a").agg(min_by("b", hash_node("b")).alias("b"))
    leader = when(hash_node("a") < hash_node("b"), col("a")).otherwise(col("b"))
    return min_hash_neighbour.select(col("a").alias("node"), leader.alias("leader"))
