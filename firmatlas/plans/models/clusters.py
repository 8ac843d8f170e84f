"""K-means clustering of municipalities by economic activity."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    explode,
    expr,
    lit,
    map_keys,
    nvl,
    posexplode,
    transform,
)

from firmatlas import defaults
from firmatlas.functions.identifiers import division
from firmatlas.operators.joins import skew_safe_join
from firmatlas.plans.market.geography import count_active_by_municipality
from firmatlas.session import run_concurrently
from firmatlas.sources.registry import Registry
from firmatlas.sources.workspace import save


def municipality_clusters(
    spark: SparkSession,
    source: str,
    year: int | str = defaults.YEAR,
    month: int | str = defaults.MONTH,
    clusters: int = 5,
    min_establishments: int = 5,
    restarts: int = 10,
) -> DataFrame:
    """Cluster municipalities by their activity division shares and return each one's distance to its centroid.

    Fits k-means concurrently with ``restarts`` different seeds and keeps the model with the lowest training cost.
    """
    counts = count_active_by_municipality(
        Registry(spark, source).at(year, month), division().alias("division")
    )
    municipalities = counts.groupBy("municipio").agg(
        F.sum("establishments").alias("establishments"),
        expr(
            "map_from_entries(collect_list(struct(division, establishments))) AS counts"
        ),
    )
    municipalities = save(
        municipalities.filter(
            col("establishments") >= min_establishments
        ).sortWithinPartitions("municipio")
    )
    divisions = sorted(
        row[0]
        for row in municipalities.select(explode(map_keys("counts")))
        .distinct()
        .collect()
    )
    if not divisions:
        return municipalities.selectExpr(
            "municipio", "establishments", "0 AS cluster", "0D AS distance"
        )

    division_shares = transform(
        lit(divisions),
        lambda code: nvl(col("counts")[code], lit(0)) / col("establishments"),
    )
    features_df = municipalities.withColumn("mix", division_shares).withColumn(
        "features", array_to_vector("mix")
    )

    def fit_kmeans(seed: int) -> KMeansModel:
        # The block solver, chosen by default for dense vectors, fails with fewer distinct points than clusters.
        return KMeans(
            k=clusters,
            seed=seed,
            maxIter=100,
            tol=0.0,
            solver="row",
            predictionCol="cluster",
        ).fit(features_df)

    models = run_concurrently(spark, fit_kmeans, range(restarts))
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    shares = best_model.transform(features_df).select(
        "municipio",
        "establishments",
        "cluster",
        posexplode("mix").alias("axis", "share"),
    )
    centroids = shares.groupBy("cluster", "axis").agg(avg("share").alias("centre"))
    return (
        skew_safe_join(shares, centroids, ["cluster", "axis"])
        .groupBy("municipio", "establishments", "cluster")
        .agg(expr("sqrt(sum(pow(share - centre, 2))) AS distance"))
    )
