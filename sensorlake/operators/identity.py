"""Group station ids that are linked, directly or transitively, by a shared station URL.

Groups are found with the alternating large-star and small-star steps of Kiveris et al.,
"Connected Components in MapReduce and Beyond" (2014). The number of iterations is logarithmic in
the path length, and no step collects a whole component or generates all pairs of its members.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorlake.operators.joins import with_group_aggregates
from sensorlake.operators.shaping import filter_not_null
from sensorlake.session import materialize


def build_identity_groups(observations: DataFrame) -> DataFrame:
    """Group ``idx`` values by shared ``station_url``.

    Returns one row per ``idx`` with its group's smallest id, size and distinct URL count.
    """
    id_url_pairs = materialize(
        filter_not_null(observations, "idx").select("idx", "station_url").distinct()
    )
    url_owners = materialize(
        with_group_aggregates(
            id_url_pairs.where("station_url != ''"),
            "station_url",
            "idx",
            owner=(F.min, "idx"),
        ).select("idx", "owner")
    )
    roots = find_connected_components(
        url_owners.where("idx > owner").toDF("high", "low")
    )
    # Count each URL only for its smallest id, so that a sum gives the group's distinct URL count.
    members = (
        id_url_pairs.selectExpr("idx", "idx AS linked", "false AS owns")
        .union(url_owners.selectExpr("idx", "owner", "idx = owner"))
        .union(roots.selectExpr("high", "low", "false"))
        .groupBy("idx")
        .agg(F.min("linked").alias("group_id"), F.count_if("owns").alias("urls"))
    )
    return with_group_aggregates(
        members,
        "group_id",
        "idx",
        group_size=(F.sum, F.lit(1)),
        url_count=(F.sum, "urls"),
    ).select("idx", "group_id", "group_size", "url_count")


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Return one edge from each non-root node to its root, the smallest id in its component.

    Input edges are ``(high, low)`` pairs with high > low.
    """
    edges = materialize(edges.distinct())
    while not _has_converged(edges):
        edges = materialize(_small_star(_large_star(edges)).distinct())
    return edges


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    bidirectional_edges = edges.selectExpr(
        "stack(2, high, low, low, high) AS (id, neighbour)"
    )
    return (
        with_group_aggregates(
            bidirectional_edges, "id", "neighbour", smallest=(F.min, "neighbour")
        )
        .where("neighbour > id")
        .selectExpr("neighbour AS high", "least(id, smallest) AS low")
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    edges_with_min = with_group_aggregates(
        edges, "high", "low", smallest=(F.min, "low")
    )
    return edges_with_min.selectExpr(
        "if(low = smallest, high, low) AS high", "smallest AS low"
    )


def _has_converged(edges: DataFrame) -> bool:
    """Return True if every node with an edge to a smaller node has no other edges."""
    endpoints = edges.selectExpr("stack(2, high, true, low, false) AS (id, is_high)")
    node_status = endpoints.groupBy("id").agg(
        F.expr("bool_or(is_high) AND count(*) > 1 AS unsettled")
    )
    return node_status.where("unsettled").isEmpty()
