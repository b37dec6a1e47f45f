"""Risk profiles: k-means on percent ranks of mean, standard deviation, skewness and kurtosis.

A single k-means run can end in a poor local optimum, so Spark's k-means is run several times over
all symbols. The best centroids are then refined until they converge with no empty cluster.
"""

from concurrent.futures import ThreadPoolExecutor

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    col,
    count,
    desc,
    format_string,
    get,
    lit,
    posexplode,
    sqrt,
    when,
    zeroifnull,
)

from tickfold.functions.moments import Moments
from tickfold.models.series import MIN_DAYS
from tickfold.operators.ordering import with_running_totals
from tickfold.storage.files import materialize

RANK_COLUMNS = ("avg_rank", "std_rank", "skewness_rank", "kurtosis_rank")

_CONCURRENT_RUNS = 6

# Convergence threshold: iteration stops when no centroid moves further than this.
_TOLERANCE = 1e-3


def compute_risk_ranks(returns_df: DataFrame, min_days: int = MIN_DAYS) -> DataFrame:
    """Rank each symbol on each statistic, as the fraction of symbols with a smaller value."""
    moments = Moments.of_group("close_return")
    statistics = array(moments.mean, moments.std, moments.skewness, moments.kurtosis)
    is_eligible = (moments.n >= min_days) & moments.varied
    # Round to 12 significant digits so that identical series tie regardless of summation order.
    rounded_value = format_string("%.11e", "value").cast("double")
    stats_df = materialize(
        returns_df.groupBy("symbol")
        .agg(when(is_eligible, statistics).alias("statistics"))
        .select("symbol", posexplode("statistics").alias("statistic", "value"))
        .withColumn("value", rounded_value),
        "risk-statistics",
    )
    value_counts_df = stats_df.groupBy("statistic", "value").agg(
        count("*").alias("symbols")
    )
    percent_rank = (col("running_symbols") - col("symbols")) / col("total_symbols")
    cumulative_df = with_running_totals(
        value_counts_df, "statistic", ["value"], ["symbols"]
    )
    rank_aggs = (
        F.max(when(col("statistic") == position, percent_rank)).alias(name)
        for position, name in enumerate(RANK_COLUMNS)
    )
    return (
        stats_df.join(cumulative_df, ["statistic", "value"])
        .groupBy("symbol")
        .agg(*rank_aggs)
    )


def _fit_best_centroids(
    ranks_df: DataFrame, n_clusters: int, restarts: int
) -> np.ndarray:
    """Return the lowest-cost centroids of several runs, each with its own k-means|| seed."""
    features_df = ranks_df.select(
        array_to_vector(array(*RANK_COLUMNS)).alias("features")
    ).persist()

    def fit_kmeans(seed: int) -> tuple[float, list]:
        model = KMeans(k=n_clusters, seed=seed, tol=_TOLERANCE).fit(features_df)
        return model.summary.trainingCost, model.clusterCenters()

    try:
        with ThreadPoolExecutor(_CONCURRENT_RUNS) as pool:
            return np.array(
                min(
                    pool.map(fit_kmeans, range(restarts)), key=lambda result: result[0]
                )[1]
            )
    finally:
        features_df.unpersist()


def _centroid_distances(centroids: np.ndarray) -> Column:
    def distance_to(centroid: np.ndarray) -> Column:
        return sqrt(
            sum(
                (col(name) - float(coord)) ** 2
                for name, coord in zip(RANK_COLUMNS, centroid)
            )
        )

    return array(*map(distance_to, centroids))


def _assign_nearest_centroid(ranks_df: DataFrame, centroids: np.ndarray) -> DataFrame:
    distances_df = ranks_df.withColumn("distances", _centroid_distances(centroids))
    nearest_index = array_position("distances", array_min("distances")) - 1
    return distances_df.withColumn("nearest", nearest_index.cast("int"))


def cluster_symbols(
    returns_df: DataFrame,
    n_clusters: int = 4,
    min_days: int = MIN_DAYS,
    restarts: int = 12,
) -> DataFrame:
    """Return each symbol's risk ranks, its cluster (`profile`) and its `distance` to the centroid.

    Profiles are numbered from 0 in order of their minimum symbol. There are fewer than `n_clusters`
    only if there are fewer distinct rank vectors.
    """
    ranks_df = materialize(compute_risk_ranks(returns_df, min_days), "risk-ranks")
    n_clusters = min(n_clusters, ranks_df.select(*RANK_COLUMNS).distinct().count())
    if n_clusters <= 1:
        global_mean = ranks_df.agg(
            *(zeroifnull(avg(name)) for name in RANK_COLUMNS)
        ).first()
        return ranks_df.withColumns(
            {
                "profile": lit(0),
                "distance": _centroid_distances(np.array([global_mean]))[0],
            }
        )

    centroids = _fit_best_centroids(ranks_df, n_clusters, restarts)
    while True:
        assigned_df = _assign_nearest_centroid(ranks_df, centroids)
        cluster_aggs = F.min("symbol").alias("least"), array(
            *map(avg, RANK_COLUMNS)
        ).alias("mean")
        clusters = sorted(assigned_df.groupBy("nearest").agg(*cluster_aggs).collect())
        means = np.array([cluster["mean"] for cluster in clusters])
        if len(means) < n_clusters:
            distances_df = assigned_df.select(
                *RANK_COLUMNS, array_min("distances").alias("gap")
            ).distinct()
            farthest_points = (
                distances_df.orderBy(desc("gap"))
                .select(*RANK_COLUMNS)
                .take(n_clusters - len(means))
            )
            means = np.vstack([means, farthest_points])
        elif np.linalg.norm(means - centroids, axis=1).max() <= _TOLERANCE:
            break
        centroids = means

    min_symbols = [cluster["least"] for cluster in clusters]
    profile_ids = lit([sorted(min_symbols).index(symbol) for symbol in min_symbols])
    return assigned_df.select(
        "symbol",
        *RANK_COLUMNS,
        get(profile_ids, col("nearest")).alias("profile"),
        get(_centroid_distances(means), col("nearest")).alias("distance"),
    )
