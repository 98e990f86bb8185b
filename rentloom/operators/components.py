"""Connected components by randomised contraction (Bögeholz, Brand and Todor, 2020).

Each iteration merges every node into its minimum-hash neighbour and drops the resulting
self-loops. The graph shrinks by a constant factor on average, so even a long chain converges in a
logarithmic number of iterations, each cheaper than the last.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentloom.sources.scratch import checkpoint, materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Return a ``node`` to ``component`` mapping for ``edges`` (bigint columns ``a`` and ``b``).

    A component is identified by one of its nodes. Unmapped nodes use their own id as component id.
    """
    mappings = []
    edges = _simplify_edges(edges)
    while not edges.isEmpty():
        # Using each seed twice contracts a star graph of any size in two iterations.
        mapping = checkpoint(_find_min_hash_neighbours(edges, seed=len(mappings) // 2))
        edges = _simplify_edges(
            _relabel_nodes(_relabel_nodes(edges, "a", mapping), "b", mapping)
        )
        mappings.append(mapping)

    components = mappings.pop() if mappings else edges.toDF("node", "component")
    for mapping in reversed(mappings):
        components = checkpoint(
            _relabel_nodes(mapping, "component", components)
            .unionByName(components)
            .distinct()
        )
    return components


def _simplify_edges(edges: DataFrame) -> DataFrame:
    """Drop self-loops, deduplicate undirected edges and materialize the result.

    A checkpoint would propagate the joins' size estimate, whose digit count triples per iteration.
    """
    canonical_edges = edges.select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    )
    return materialize(canonical_edges.filter(F.col("a") != F.col("b")).distinct())


def _find_min_hash_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    """Map each node to its minimum-hash neighbour, if that hash is lower than its own."""
    a, b = (
        F.struct(F.xxhash64(endpoint, F.lit(seed)), F.col(endpoint).alias("id"))
        for endpoint in "ab"
    )
    candidates = edges.select(
        F.explode(F.array("a", "b")).alias("node"), F.least(a, b).id.alias("to")
    )
    min_neighbour = F.min_by("to", F.xxhash64("to", F.lit(seed))).alias("component")
    return (
        candidates.filter(F.col("node") != F.col("to"))
        .groupBy("node")
        .agg(min_neighbour)
    )


def _relabel_nodes(df: DataFrame, column: str, mapping: DataFrame) -> DataFrame:
    """Remap a column's node ids. Both sides are reshuffled so Spark can split skewed partitions."""
    targets = mapping.select(
        F.col("node").alias(column), F.col("component").alias("_target")
    )
    joined_df = df.join(targets, column, "left")
    return joined_df.withColumn(column, F.coalesce("_target", column)).drop("_target")
