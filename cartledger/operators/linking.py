"""Link accounts whose overlapping exports double-count orders, such as members of a household."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartledger.operators.frames import union_by_name
from cartledger.operators.joins import build_lookup_table
from cartledger.operators.skew import HotKeys
from cartledger.sources.scratch import release_materialized, materialize


def overlapping_exports(lines: DataFrame) -> DataFrame:
    """Group accounts that are connected, directly or transitively, by shared order ids.

    Each order links its accounts only to the one with the smallest id, its owner, rather than
    pairwise. The edge count is thus linear, not quadratic, in the number of exports sharing it.
    """
    account = F.col("account_id")
    owner = F.col("owner")
    order_accounts = lines.filter(F.col("order_id") != "").select("order_id", account)
    with_owners = HotKeys.find(order_accounts, ["order_id"]).with_totals(
        order_accounts.distinct(), owner=F.min(account), holders=F.count("*")
    )
    is_owner = account == owner
    # Count each order only for its owner. The null-owner rows keep every account in the output.
    links = materialize(
        union_by_name(with_owners, lines.select(account))
        .groupBy(account, owner)
        .agg(
            F.count_if(is_owner).alias("orders"),
            F.count_if(is_owner & (F.col("holders") > 1)).alias("shared"),
        )
    )
    components = connected_components(links.filter(~is_owner).select(account, owner))
    members = (
        links.groupBy(account)
        .agg(F.sum("orders").alias("orders"), F.sum("shared").alias("shared"))
        .join(components.toDF("account_id", "group_id"), "account_id", "left")
        .withColumn("group_id", F.coalesce("group_id", account))
    )
    with_group_totals = HotKeys.find(members, ["group_id"]).with_totals(
        members,
        group_size=F.count("*"),
        group_orders=F.sum("orders"),
        shared_orders=F.sum("shared"),
    )
    return with_group_totals.select(
        account, "group_id", "group_size", "group_orders", "shared_orders"
    )


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Map each ``node`` in a two-column edge list to its component's smallest node, the ``root``.

    Roots themselves are omitted. This alternates the large-star and small-star steps of Kiveris et
    al., "Connected Components in MapReduce and Beyond" (2014): the edge count never grows, and a
    chain converges in a number of iterations logarithmic in its length.
    """
    endpoints = edge_list.columns
    edges = edge_list.select(
        F.greatest(*endpoints).alias("node"), F.least(*endpoints).alias("root")
    )
    edges = materialize(edges.filter(F.col("node") != F.col("root")).distinct())
    while not _is_star_forest(edges):
        previous_edges = edges
        edges = materialize(_small_star(_large_star(edges)))
        release_materialized(previous_edges)
    return edges


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.union(edges.select("root", "node"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has exactly one neighbour."""
    is_unconverged = (F.min("root") < F.col("node")) & (F.count("*") > 1)
    nodes = (
        _symmetrize_edges(edges).groupBy("node").agg(is_unconverged.alias("unsettled"))
    )
    return nodes.filter("unsettled").isEmpty()


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    reversed_edges = edges.select("root", "node").toDF("node", "root")
    with_min_neighbour = reversed_edges.join(
        _min_smaller_neighbours(edges), "node", "left"
    )
    return with_min_neighbour.select("root", F.coalesce("least", "node")).toDF(
        "node", "root"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    with_min_neighbour = edges.join(_min_smaller_neighbours(edges), "node")
    source_node = F.when(F.col("root") == F.col("least"), F.col("node")).otherwise(
        F.col("root")
    )
    return (
        with_min_neighbour.select(source_node, "least").toDF("node", "root").distinct()
    )


def _min_smaller_neighbours(edges: DataFrame) -> DataFrame:
    """Return the minimum of each node's smaller neighbours.

    Unlike a window, this partially aggregates a high-degree node's edges before the shuffle, and
    lets the subsequent join split skewed partitions.
    """
    return build_lookup_table(edges, ["node"], least=F.min("root"))
