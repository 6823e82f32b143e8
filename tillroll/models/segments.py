"""Segments of customers who are alike in recency, frequency and spend."""

from math import ceil

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.analytics.customers import summarise_customer_activity
from tillroll.operators.totals import revenue
from tillroll.workspace import materialize_with_metrics

FEATURES = ("RecencyDays", "Orders", "Revenue_USD")

# The layout of the points follows their number alone, so the seeded start of k-means is the same
# on any cluster.
_POINTS_PER_TASK = 100_000


def customer_segments(
    orders: DataFrame, segments: int = 5, seed: int = 42
) -> DataFrame:
    """Each customer's k-means ``Segment``, numbered from 1 by falling typical spend.

    The features are logged and standardised. The centres are fitted on all distinct points, each
    weighted by its customers; each customer then takes the nearest.
    """
    customers = summarise_customer_activity(orders).withColumn("Revenue_USD", revenue())
    axes = _standardise_features(customers)
    centres = sorted(
        _fit_centroids(customers, axes, segments, seed), key=lambda point: -point[-1]
    )
    distances = [
        sum((axis - at) ** 2 for axis, at in zip(axes, centre)) for centre in centres
    ]
    nearest = "int(array_position(Distances, array_min(Distances))) as Segment"
    measured = customers.withColumn("Distances", F.array(*distances))
    return measured.selectExpr("CustomerID", *FEATURES, nearest)


def _standardise_features(customers: DataFrame) -> list[Column]:
    """Each logged feature with mean 0 and deviation 1; a constant feature is 0.

    The last digits of the moments are dropped, since they depend on how the data is split.
    """
    logs = [F.log1p(name) for name in FEATURES]
    moments = customers.select(
        *(
            F.array(F.round(F.avg(log), 10), F.round(F.stddev_pop(log), 10))
            for log in logs
        )
    ).first()
    return [
        (log - mean) / deviation if deviation else F.lit(0.0)
        for log, (mean, deviation) in zip(logs, moments)
    ]


def _fit_centroids(
    customers: DataFrame, axes: list[Column], segments: int, seed: int
) -> list[list[float]]:
    distinct, size = materialize_with_metrics(
        customers.groupBy(F.array(*axes).alias("Point")).count(), points=F.count("*")
    )
    if size["points"] <= segments:
        return sorted(row.Point for row in distinct.collect()) or [[0.0] * len(axes)]

    tasks = ceil(size["points"] / _POINTS_PER_TASK)
    points = distinct.repartition(tasks, "Point").sortWithinPartitions("Point")
    kmeans = KMeans(k=segments, seed=seed, maxIter=50, tol=0.01, weightCol="count")
    model = kmeans.fit(points.withColumn("features", array_to_vector("Point")))
    return [centre.tolist() for centre in model.clusterCenters()]
