"""The NN-descent neighbour graph as a DataFrame, and the joins that generate neighbour-of-neighbour candidates.

A neighbour list is the set of rows for one ``node``: each ``neighbour`` with its ``cosine`` similarity and 1-based rank
(``place``). Entries added in the last iteration are flagged ``fresh``. A *link* is an edge that satisfies ``is_link``.
A list containing only links is *saturated*: more links may exist than fit, so it is flagged ``enlarged`` and its
capacity is doubled until it exceeds the link count. A list still saturated at maximum capacity is flagged ``crowded``.

Vectors are compared within candidate groups keyed by ``meeting``. Each ``node`` in a group is a query (``asks``), a
candidate (``offered``), or both.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerhouse.operators.joins import lookup


def improved(
    graph: DataFrame | None, edges: DataFrame, is_link: Column, k: int, max_k: int
) -> DataFrame:
    """Merge edges into neighbour lists with an initial capacity of ``k``. Links are added in both directions."""
    forward = F.struct("node", "neighbour")
    reverse = F.struct(
        F.col("neighbour").alias("node"), F.col("node").alias("neighbour")
    )
    directions = F.inline(
        F.when(is_link, F.array(forward, reverse)).otherwise(F.array(forward))
    )
    entries = edges.select(directions, "cosine", F.lit(True).alias("fresh"))
    if graph is not None:
        entries = entries.union(
            graph.select("node", "neighbour", "cosine", F.lit(False))
        )
    merged = (
        entries.groupBy("node", "neighbour")
        .agg(F.max("cosine"), F.bool_and("fresh"))
        .toDF(*entries.columns)
    )

    node_window = Window.partitionBy("node")
    link_count = F.count_if(is_link).over(node_window)
    capacity = k * F.pow(2, F.greatest(F.ceil(F.log2((link_count + 1) / k)), F.lit(0)))
    hub = F.least("node", F.min(F.when(is_link, F.col("neighbour"))).over(node_window))
    state_cols = {
        "room": capacity,
        "enlarged": link_count >= k,
        "crowded": link_count >= max_k,
        "hub": hub,
    }
    return (
        _top_k_edges(merged, "node", "neighbour", max_k)
        .withColumns(state_cols)
        .filter("place <= room")
        .drop("room")
    )


def build_local_joins(graph: DataFrame, k: int) -> DataFrame:
    """Group each node's top ``k`` forward and reverse neighbours for comparison, skipping groups with no new entries."""
    forward = graph.filter(F.col("place") <= k)
    reverse = _top_k_edges(forward, "neighbour", "node", k).select(
        "neighbour", "node", "fresh"
    )
    by_node = (
        forward.select("node", "neighbour", "fresh").union(reverse).groupBy("node")
    )
    groups = by_node.agg(
        F.collect_set("neighbour").alias("guests"), F.bool_or("fresh").alias("fresh")
    )
    members = groups.filter("fresh").select(
        F.xxhash64("node"), F.explode("guests"), F.lit(True), F.lit(True)
    )
    return members.toDF("meeting", "node", "asks", "offered")


def build_candidate_pools(graph: DataFrame, is_link: Column) -> DataFrame:
    """Pool enlarged neighbour lists by ``hub`` (the smallest node in the list), with each list's node as a query.

    Lists in a dense cluster are nearly identical. Pooling compares a pair once rather than once per shared neighbour.
    """
    links = graph.filter(F.col("enlarged") & ~F.col("crowded") & is_link)
    nodes = links.filter("place = 1").select(
        "hub", "node", F.explode(F.lit([True, False])).alias("asks"), "fresh"
    )
    neighbours = links.select("hub", "neighbour", F.lit(False), "fresh")
    return (
        nodes.union(neighbours)
        .groupBy("hub", "node", "asks")
        .agg(F.bool_or("fresh").alias("fresh"))
    )


def split_into_tiles(pools: DataFrame, block_size: int) -> DataFrame:
    """Hash the queries and candidates of each changed pool into blocks, with a tile per query/candidate block pair."""
    is_query = F.col("asks")
    pool_stats = pools.groupBy("hub").agg(
        F.ceil(F.count_if(is_query) / block_size).alias("asking_parts"),
        F.ceil(F.count_if(~is_query) / block_size).alias("offered_parts"),
        F.bool_or("fresh").alias("changed"),
    )
    block = F.pmod(
        F.xxhash64("node"),
        F.when(is_query, F.col("asking_parts")).otherwise(F.col("offered_parts")),
    )
    num_other_blocks = F.when(is_query, F.col("offered_parts")).otherwise(
        F.col("asking_parts")
    )
    tiles = lookup(
        pools, pool_stats.filter("changed AND offered_parts > 0"), "hub", "inner"
    )
    tiles = tiles.withColumn(
        "other_part", F.explode(F.sequence(F.lit(0), num_other_blocks - 1))
    )
    tile_id = F.when(is_query, F.xxhash64("hub", block, "other_part")).otherwise(
        F.xxhash64("hub", "other_part", block)
    )
    return tiles.select(
        tile_id.alias("meeting"), "node", is_query, (~is_query).alias("offered")
    )


def _top_k_edges(
    edges: DataFrame, partition_col: str, tiebreak_col: str, k: int
) -> DataFrame:
    """Keep the top ``k`` edges by cosine similarity for each value of ``partition_col``.

    Spark also applies the limit before the shuffle, so high-degree nodes do not cause skew.
    """
    rank = F.row_number().over(
        Window.partitionBy(partition_col).orderBy(F.desc("cosine"), tiebreak_col)
    )
    return edges.withColumn("place", rank).filter(F.col("place") <= k)
