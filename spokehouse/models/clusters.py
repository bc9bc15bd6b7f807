"""Cluster stations by their hourly departure profiles."""

from __future__ import annotations

from functools import partial

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokehouse.operators.branches import run_in_parallel
from spokehouse.operators.checkpoints import materialize_with_stats
from spokehouse.operators.history import read_current_trips
from spokehouse.sinks.warehouse import Warehouse

_RESTARTS = 3


def cluster_stations(
    trips: DataFrame,
    warehouse: Warehouse,
    num_clusters: int = 3,
    min_departures: int = 50,
) -> DataFrame:
    """Cluster stations by the share of their departures in each hour, running k-means to convergence.

    The lowest-cost model of several restarts is used, and its centres are published as ``station_cluster_centres``.
    """
    hourly_counts_sql = ", ".join(f"count_if(hour = {hour})" for hour in range(24))
    profiles = materialize_with_stats(
        trips.selectExpr("start_station_id AS station_id", "hour(start_time) AS hour")
        .dropna()
        .groupBy("station_id")
        .agg(
            F.count("*").alias("departures"),
            F.expr(f"array({hourly_counts_sql}) AS by_hour"),
        )
        .filter(f"departures >= {min_departures}")
        .select(
            "station_id",
            "departures",
            F.expr("int(array_position(by_hour, array_max(by_hour))) - 1 AS peak_hour"),
            array_to_vector(
                F.expr("transform(by_hour, count -> count / departures)")
            ).alias("features"),
        )
    )
    if profiles.count == 0:
        return profiles.rows.drop("features").withColumn("cluster", F.lit(0))

    def fit(seed: int) -> KMeansModel:
        return KMeans(
            k=num_clusters, tol=0, maxIter=300, seed=seed, predictionCol="cluster"
        ).fit(profiles.rows)

    models = run_in_parallel(
        warehouse.spark, *(partial(fit, seed) for seed in range(_RESTARTS))
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    centres_sql = ", ".join(
        f"array({', '.join(f'{share!r}d' for share in c.tolist())})"
        for c in best_model.clusterCenters()
    )
    warehouse.publish(
        "station_cluster_centres",
        warehouse.spark.sql(
            f"SELECT posexplode(array({centres_sql})) AS (cluster, hour_shares)"
        ),
    )
    return best_model.transform(profiles.rows).drop("features")


def station_usage_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the busier bike stations into three usage clusters by hourly departure profile."""
    return cluster_stations(
        read_current_trips(spark, data_dir), Warehouse.scratch(spark)
    )
