"""Connected components by iterative contraction, without collecting a component on one machine."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.operators.joins import Lookup, salted_join
from tillroll.workspace import materialize, materialize_with_metrics


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each connected ``node`` to a ``root``, the representative of its component.

    ``edges`` has two bigint columns, ``node`` and ``other``. Each round relabels every node with
    the minimum of itself and its neighbours, then drops self-loops. Every other round uses a
    hashed ordering, so that even a sorted chain shrinks by a constant factor
    (Bögeholz, Brand and Todor, "In-database connected component analysis", 2020). Each round is
    materialized, and high-degree nodes are handled with partial aggregation and salted joins.
    """
    rounds: list[Lookup] = []
    while True:
        edges, metrics = materialize_with_metrics(
            edges.filter("node != other")
            .selectExpr("greatest(node, other) as node", "least(node, other) as other")
            .distinct(),
            links=F.count("*"),
        )
        if not metrics["links"]:
            break
        rounds.append(leaders := _elect_leaders(edges, len(rounds)))
        for _ in ("node", "other"):
            edges = leaders.attach_by_shuffle(edges).selectExpr(
                "other as node", "leader as other"
            )

    if not rounds:
        return edges.toDF("node", "root")
    roots = rounds.pop().table.selectExpr("node", "leader as root")
    for leaders in reversed(rounds):
        leader_roots = roots.toDF("leader", "root")
        if leaders.may_be_skewed:
            joined = salted_join(
                leaders.table, materialize(leader_roots), ["leader"], "left"
            )
        else:
            joined = leaders.table.join(leader_roots, "leader", "left")
        roots = joined.selectExpr("node", "nvl(root, leader) as root")
    return roots


def _elect_leaders(edges: DataFrame, round_number: int) -> Lookup:
    def sort_key(node: Column) -> Column:
        return F.xxhash64(F.lit(round_number), node) if round_number % 2 else node

    node, other = F.col("node"), F.col("other")
    min_node = F.when(sort_key(node) < sort_key(other), node).otherwise(other)
    endpoints = edges.select(
        min_node.alias("leader"), F.explode(F.array(node, other)).alias("node")
    )
    leaders = endpoints.groupBy("node").agg(
        F.min_by("leader", sort_key(F.col("leader"))).alias("leader"),
        F.count("*").alias("degree"),
    )
    return Lookup(leaders, "node", rows_per_key="degree")
