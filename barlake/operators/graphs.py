"""Graph algorithms that traverse paths of any depth in a logarithmic number of iterations.

Each iteration is checkpointed to the shared scratch directory. This truncates lineage, so losing
an executor only requires recomputing the current iteration.
"""

from itertools import cycle

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, when

from barlake.operators.joins import skew_join
from barlake.storage.scratch import IterationState


def resolve_chains(links: DataFrame) -> DataFrame:
    """Resolve each `node` to the `last` node of its chain. `hops` counts the nodes on that path.

    `links` has one row per `node`, with a `successor` that is another row's node or null. A node
    without a successor resolves to itself with one hop. Uses pointer jumping, which doubles the
    distance covered in each iteration.
    """
    state = IterationState(links.sparkSession, "chains")
    is_terminal = col("successor").isNull()
    paths = links.select(
        "node",
        coalesce("successor", "node").alias("last"),
        when(is_terminal, 0).otherwise(1).cast("bigint").alias("distance"),
        is_terminal.alias("arrived"),
    )
    paths, unresolved_count = state.store(paths, counting=~col("arrived"))
    while unresolved_count:
        next_paths = paths.toDF("last", "further", "beyond", "arrives")
        extended_paths = skew_join(
            paths, next_paths, "last", spread_by=["node"]
        ).select(
            "node",
            col("further").alias("last"),
            (col("distance") + col("beyond")).alias("distance"),
            col("arrives").alias("arrived"),
        )
        previous_unresolved_count = unresolved_count
        paths, unresolved_count = state.store(extended_paths, counting=~col("arrived"))
        # In an acyclic chain, every iteration resolves at least one more node.
        if unresolved_count == previous_unresolved_count:
            raise ValueError("the links form a cycle")
    return paths.select("node", "last", (col("distance") + 1).alias("hops"))


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` with the minimum node of its connected component as `root`.

    `edges` has two columns, one per endpoint. Root nodes have no output row. Uses the alternating
    algorithm from Kiveris et al., "Connected Components in MapReduce and Beyond" (2014).
    """
    state = IterationState(edges.sparkSession, "components")
    src, dst = map(col, edges.columns)
    oriented_edges = edges.filter(src != dst).select(
        greatest(src, dst).alias("node"), least(src, dst).alias("root")
    )
    edges, edge_count = state.store(oriented_edges.distinct())
    star_operations = cycle((_small_star, _large_star))
    stable_iterations = 0
    while edge_count and stable_iterations < 2:
        updated_edges = (
            next(star_operations)(edges)
            .groupBy("node", "root")
            .agg(F.max("moved").alias("moved"))
        )
        checkpointed, changed_count = state.store(updated_edges, counting=col("moved"))
        edges = checkpointed.drop("moved")
        stable_iterations = 0 if changed_count else stable_iterations + 1
    return edges


def _get_min_neighbours(edges: DataFrame, key: str) -> DataFrame:
    return edges.groupBy(col("node").alias(key)).agg(F.min("root").alias("least"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    joined = skew_join(
        edges, _get_min_neighbours(edges, "node"), "node", spread_by=["root"]
    )
    is_changed = col("root") != col("least")
    return joined.select(
        when(is_changed, col("root")).otherwise(col("node")).alias("node"),
        col("least").alias("root"),
        is_changed.alias("moved"),
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of its smaller neighbours, if any."""
    min_neighbours = _get_min_neighbours(edges, "root")
    joined = skew_join(edges, min_neighbours, "root", "left", spread_by=["node"])
    return joined.select(
        "node",
        coalesce("least", "root").alias("root"),
        col("least").isNotNull().alias("moved"),
    )
