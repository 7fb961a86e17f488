"""Compute connected components by alternating large-star and small-star steps.

Based on Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of
iterations is logarithmic in the length of a chain, and the edge count never increases.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from floodmark.operators.keyed import join_dimension
from floodmark.storage.scratch import materialize


def link_by_shared_values(df: DataFrame, node_col: str) -> DataFrame:
    """Build edges (``node``, ``peer``) connecting nodes that match on all columns other than ``node_col``.

    Each node links to the smallest node in its group, so connecting n nodes takes only n - 1 edges.
    """
    join_keys = [name for name in df.columns if name != node_col]
    groups_df = df.groupBy(*join_keys).agg(
        F.min(node_col).alias("peer"), F.count("*").alias("holders")
    )
    linked_df = join_dimension(
        df, groups_df.where(F.col("holders") > 1), *join_keys, how="inner"
    )
    return linked_df.select(F.col(node_col).alias("node"), "peer")


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Map each ``node`` to its ``root``, the smallest node in its component. Root nodes are omitted."""
    edges_df = edges_df.where(F.col("node") != F.col("peer")).select(
        F.greatest("node", "peer").alias("node"), F.least("node", "peer").alias("peer")
    )
    edges_df = materialize(edges_df, "edges").rows
    while True:
        result = materialize(
            _small_star(_large_star(edges_df)), "edges", moved=F.count_if("moved")
        )
        edges_df = result.rows.drop("moved")
        if not result.measures["moved"]:
            return edges_df.withColumnRenamed("peer", "root")


def _get_min_peers(edges_df: DataFrame) -> DataFrame:
    return edges_df.groupBy("node").agg(F.min("peer").alias("least"))


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Redirect each edge to its peer's smallest peer, if there is one."""
    min_peers_df = _get_min_peers(edges_df).withColumnRenamed("node", "peer")
    return join_dimension(edges_df, min_peers_df, "peer").select(
        "node",
        F.coalesce("least", "peer").alias("peer"),
        F.col("least").isNotNull().alias("moved"),
    )


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Keep only each node's edge to its smallest peer, and link its other peers to that peer."""
    is_non_min_peer = F.col("peer") != F.col("least")
    node = F.when(is_non_min_peer, F.col("peer")).otherwise(F.col("node"))
    return (
        join_dimension(edges_df, _get_min_peers(edges_df), "node")
        .groupBy(node.alias("node"), F.col("least").alias("peer"))
        .agg(F.max(F.col("moved") | is_non_min_peer).alias("moved"))
    )
