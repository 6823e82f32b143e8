"""PageRank over the transitions between each customer's consecutive purchases."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.operators.ordered import apply_range_partitioned_window
from tillroll.workspace import materialize, materialize_with_metrics

_ITERATIONS_PER_CHECKPOINT = 10


def count_purchase_transitions(orders: DataFrame) -> DataFrame:
    """Count transitions from ``Source`` to ``Target``; ``Source`` is null for a first purchase."""
    purchases = orders.select(
        "CustomerID", "OrderDate", "OrderID", "ProductName"
    ).dropna()
    with_previous = apply_range_partitioned_window(
        purchases,
        ["CustomerID"],
        ["OrderDate", "OrderID"],
        previous={"Source": "ProductName"},
    )
    return with_previous.groupBy("Source", F.col("ProductName").alias("Target")).agg(
        F.count("*").alias("Moves")
    )


def next_purchase_rank(
    orders: DataFrame, steps: int = 20, damping: float = 0.85
) -> DataFrame:
    """Return each product's ``MovesIn`` and PageRank ``Score`` after ``steps`` iterations.

    Scores sum to 1. Dangling nodes (products with no outgoing transitions) distribute their score
    uniformly. A virtual node with an empty name holds the base score common to all products, so
    each iteration is one join and one aggregation, with no total to collect in between.
    """
    transitions = materialize(count_purchase_transitions(orders))
    products, metrics = materialize_with_metrics(
        _compute_product_degrees(transitions), rows=F.count("*")
    )
    uniform_weight = 1 / max(metrics["rows"], 1)
    edges = materialize(_build_weighted_edges(transitions, products, uniform_weight))

    scores = orders.sparkSession.range(0, 1, numPartitions=1).select(
        F.lit("").alias("Source"), F.lit(uniform_weight).alias("Score")
    )
    incoming_score = damping * F.sum(F.col("Share") * F.col("Score"))
    teleport_score = F.when(
        F.col("Target") == "", (1 - damping) * uniform_weight
    ).otherwise(0.0)
    for step in range(1, steps + 1):
        scores = (
            edges.join(scores.hint("shuffle_hash"), "Source")
            .groupBy("Target")
            .agg((incoming_score + teleport_score).alias("Score"))
            .withColumnRenamed("Target", "Source")
        )
        if step % _ITERATIONS_PER_CHECKPOINT == 0 or step == steps:
            scores = materialize(scores)

    base_score = scores.filter("Source = ''").select("Score").scalar()
    return products.join(scores, "Source", "left").select(
        F.col("Source").alias("ProductName"),
        "MovesIn",
        (F.expr("nvl(Score, 0)") + base_score).alias("Score"),
    )


def _compute_product_degrees(transitions: DataFrame) -> DataFrame:
    """Return each product (``Source``) with its weighted degrees, ``MovesIn`` and ``MovesOut``."""
    endpoints_sql = (
        "stack(2, Target, if(Source is null, 0L, Moves), 0L, Source, 0L, Moves)"
    )
    return (
        transitions.selectExpr(f"{endpoints_sql} as (Source, Arriving, Leaving)")
        .filter("Source is not null")
        .groupBy("Source")
        .agg(F.sum("Arriving").alias("MovesIn"), F.sum("Leaving").alias("MovesOut"))
    )


def _build_weighted_edges(
    transitions: DataFrame, products: DataFrame, uniform_weight: float
) -> DataFrame:
    """Build edges weighted by their ``Share`` of the source's score, including the virtual node."""
    out_degree = F.sum("Moves").over(Window.partitionBy("Source"))
    product_edges = transitions.filter("Source is not null").select(
        "Source", "Target", (F.col("Moves") / out_degree).alias("Share")
    )
    to_virtual_node = products.select(
        "Source",
        F.lit("").alias("Target"),
        F.when(F.col("MovesOut") == 0, uniform_weight).otherwise(0.0).alias("Share"),
    )
    edges = product_edges.unionByName(to_virtual_node)
    from_virtual_node = edges.groupBy("Target").agg(
        F.lit("").alias("Source"), F.sum("Share").alias("Share")
    )
    return edges.unionByName(from_virtual_node)
