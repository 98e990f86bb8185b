"""Connected components of a similarity graph whose edges mostly form small, dense clusters.

Each task first computes the local components of a bounded shard of the edges. These are then
merged across shards by the general distributed graph contraction.
"""

from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentloom.llm.rows import salted_join
from rentloom.operators.components import connected_components
from rentloom.shipping import ship_package
from rentloom.sources.scratch import materialize

LINKS_PER_SHARD = 1_000_000


def label_components(links: DataFrame) -> DataFrame:
    """Label each ``node`` with its ``component``, given distinct edges (bigints ``a``, ``b``)."""
    ship_package(links.sparkSession)
    links = materialize(links)
    n_shards = max(1, ceil(links.count() / LINKS_PER_SHARD))
    sharded_df = links.withColumn(
        "shard", F.pmod(F.xxhash64("a", "b"), F.lit(n_shards))
    )
    local_components_df = sharded_df.groupBy("shard").applyInArrow(
        _merge_shard, "node long, component long"
    )
    if n_shards == 1:
        return local_components_df

    # A node has at most one row per shard.
    nodes_df = local_components_df.groupBy("node").agg(
        F.collect_set("component").alias("roots")
    )
    nodes_df = materialize(nodes_df.withColumn("root", F.array_min("roots")))
    root_edges_df = nodes_df.select(
        F.col("root").alias("a"), F.explode("roots").alias("b")
    )
    merged_df = connected_components(root_edges_df).withColumnRenamed("node", "root")
    roots_df = nodes_df.groupBy("root").count().join(merged_df, "root", "left")
    labelled_df = salted_join(nodes_df, roots_df, "root", "count", ["node"])
    return labelled_df.select(
        "node", F.coalesce("component", "root").alias("component")
    )


def _merge_shard(links: pa.Table) -> pa.Table:
    """Compute a shard's connected components with vectorised union-find.

    Attaches each root to its smallest neighbour and compresses paths until no edge spans two trees.
    """
    nodes, endpoints = np.unique(
        np.concatenate([links["a"], links["b"]]), return_inverse=True
    )
    parents = np.arange(len(nodes))
    endpoints = endpoints.reshape(2, -1)
    while endpoints.size:
        np.minimum.at(parents, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(grandparents := parents[parents], parents):
            parents = grandparents
        endpoints = parents[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    return pa.table({"node": nodes, "component": nodes[parents]})
