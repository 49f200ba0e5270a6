"""Clustering of countries into peer groups by population, area and GDP."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from factatlas.operators.records import select_numeric_facts
from factatlas.schemas import NUMERIC_FACTS
from factatlas.sources.workspace import materialize

Z_COLUMNS = [f"z_{fact}" for fact in NUMERIC_FACTS]


def _mean_and_stddev(column: str) -> Column:
    # Rounding error can give a constant column a nonzero stddev, which must not be scaled up to 1.
    return F.struct(
        F.avg(column), F.when(F.max(column) > F.min(column), F.stddev_pop(column))
    )


def compute_z_scores(records: DataFrame) -> DataFrame:
    """Compute z-scores of log population, area and GDP for countries that have all three."""
    log_facts = select_numeric_facts(records).select(
        "doc_id", *map(F.ln, NUMERIC_FACTS)
    )
    log_facts = materialize(log_facts.toDF("doc_id", *Z_COLUMNS).dropna())
    moments = log_facts.agg(*map(_mean_and_stddev, Z_COLUMNS)).first()
    return log_facts.withColumns(
        {
            column: (F.col(column) - mean) / stddev if stddev else F.lit(0.0)
            for column, (mean, stddev) in zip(Z_COLUMNS, moments)
        }
    )


def peer_groups(records: DataFrame, num_clusters: int = 8, seed: int = 1) -> DataFrame:
    """Return each country's k-means ``cluster_id`` and its ``distance`` from the centroid."""
    z_scores = compute_z_scores(records)
    if z_scores.isEmpty():
        return z_scores.withColumns({"cluster_id": F.lit(0), "distance": F.lit(0.0)})
    points = VectorAssembler(inputCols=Z_COLUMNS, outputCol="features").transform(
        z_scores
    )
    k_means = KMeans(
        k=num_clusters, seed=seed, maxIter=60, tol=0.01, predictionCol="cluster_id"
    )
    clustered = k_means.fit(points).transform(points).drop("features")
    # Small enough to broadcast: one row per cluster.
    centroids = F.broadcast(
        clustered.groupBy("cluster_id").agg(
            *(F.avg(z).alias(f"mean_{z}") for z in Z_COLUMNS)
        )
    )
    distance = F.sqrt(sum((F.col(z) - F.col(f"mean_{z}")) ** 2 for z in Z_COLUMNS))
    return clustered.join(centroids, "cluster_id").select(
        *clustered.columns, distance.alias("distance")
    )
