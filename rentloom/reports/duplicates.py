"""Detection of duplicate, near-duplicate and reposted listings."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentloom.operators import grouping
from rentloom.operators.components import connected_components
from rentloom.sources.scratch import checkpoint, materialize

NEAR_DUPLICATE_KEYS = ["ville", "prix", "surface_m2"]
REPOST_KEYS = [*NEAR_DUPLICATE_KEYS, "titre"]


def find_duplicate_links(staged: DataFrame) -> DataFrame:
    """Return rows with a duplicate link, flagging all but the first per link as ``is_extra``."""
    rows = staged.select("id", "run_id", "lien")
    aggregates = {"runs": F.count_distinct("run_id"), "_first": F.min("id")}
    duplicates = grouping.find_duplicates(rows, ["lien"], "id", **aggregates)
    return duplicates.withColumn("is_extra", F.col("id") != F.col("_first")).drop(
        "_first"
    )


def find_near_duplicates(listings: DataFrame) -> DataFrame:
    """Return listings that match another on city, price and surface area, regardless of link."""
    rows = listings.select("id", "lien", *NEAR_DUPLICATE_KEYS)
    duplicates = grouping.find_duplicates(
        rows, NEAR_DUPLICATE_KEYS, "id", group_id=F.min("id")
    )
    return duplicates.withColumnRenamed("copies", "group_size")


def group_reposts(snapshots: DataFrame) -> DataFrame:
    """Group rows into connected components, matching on link or on ``REPOST_KEYS``.

    Rows with the same link are collapsed into one node. Nodes sharing a repost key are then
    connected to their minimum node, so the graph has at most one edge per row, not one per pair.
    """
    salted = grouping.with_salt(snapshots, ["lien"], [grouping.id_block("row_id")])
    min_row_id = F.min("row_id").alias("node")
    with_link = salted.dropna(subset="lien")
    link_nodes = grouping.sort_aggregate(
        with_link, ["lien"], min_row_id, grouping.collect_salts()
    )
    rows = materialize(
        grouping.join_by_salt(salted, link_nodes, ["lien"], "left").select(
            "row_id",
            F.coalesce("node", "row_id").alias("node"),
            F.col("node").eqNullSafe(F.col("row_id")).alias("opens_link"),
            *REPOST_KEYS,
        )
    )
    posts = rows.dropna(subset=REPOST_KEYS).select("node", *REPOST_KEYS).distinct()
    edges = grouping.find_duplicates(posts, REPOST_KEYS, "node", b=F.min("node"))
    components = connected_components(edges.select(F.col("node").alias("a"), "b"))

    salt_cols = [grouping.id_block("row_id")]
    members = grouping.salted_lookup(
        rows.drop(*REPOST_KEYS), components, ["node"], salt_cols
    )
    members = members.select(
        "row_id", "opens_link", F.coalesce("component", "node").alias("group")
    )
    members = checkpoint(grouping.with_salt(members, ["group"], salt_cols))
    groups = members.groupBy("group").agg(
        F.min("row_id").alias("group_id"),
        F.count("*").alias("group_rows"),
        F.count_if("opens_link").alias("group_liens"),
        grouping.collect_salts(),
    )
    return grouping.join_by_salt(members, groups, ["group"]).drop("opens_link", "group")
