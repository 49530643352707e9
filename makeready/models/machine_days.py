"""Cluster machine days by their shares of setup, run and idle time using k-means.

The three shares sum to 1, so they lie on a simplex that a fixed grid bins into a few hundred
cells. K-means is restarted several times on those cells, and the best result is refined on the
full dataset. This takes one or two passes over the data instead of dozens, and avoids poor
local optima.
"""

import warnings

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    avg,
    col,
    count,
    count_if,
    floor,
    lit,
    struct,
)

from makeready.functions.clock import business_date
from makeready.functions.measures import ratio, sum_by_entry_type
from makeready.operators.filters import keep, filter_entry_types
from makeready.plans.inputs import load_entries
from makeready.rules import DEFAULT_RULES, IDLE, RUN, SETUP, ShopRules
from makeready.workspace import materialize

_SHARE_COLUMNS = {"setup_share": SETUP, "run_share": RUN, "idle_share": IDLE}
_GRID_STEPS = 40
_NUM_RESTARTS = 12
_MAX_ITERATIONS = 100
# Refinement has converged when an iteration reassigns at most this fraction of the days.
_CONVERGENCE_TOLERANCE = 0.005


def compute_time_shares(
    entries: DataFrame, rules: ShopRules = DEFAULT_RULES
) -> DataFrame:
    """Compute the fractions of setup, run and idle hours per machine and business date."""
    timed_entries = filter_entry_types(entries, *_SHARE_COLUMNS.values())
    timed_entries = keep(
        timed_entries, col("end_ts").isNotNull() & (col("spent_h") > 0)
    )
    # Scale to whole numbers so that days with the same proportions get exactly equal shares.
    micro_h = (col("spent_h") * 1_000_000).cast("double")
    date_col = business_date(col("end_ts"), rules).alias("business_date")
    shares = (
        ratio(sum_by_entry_type(entry_type, micro_h), F.sum(micro_h)).alias(name)
        for name, entry_type in _SHARE_COLUMNS.items()
    )
    return timed_entries.groupBy("machine_id", date_col).agg(*shares)


def cluster_days(shares: DataFrame, num_clusters: int = 4) -> DataFrame:
    """Add ``cluster_no`` to the output of :func:`compute_time_shares`.

    Produces fewer than ``num_clusters`` clusters if there are too few distinct points.
    """
    days = materialize(shares)
    grid_keys = [
        floor(col(name) * _GRID_STEPS) for name in ("setup_share", "run_share")
    ]
    cell_stats = (
        days.groupBy(*grid_keys).agg(count("*"), *map(avg, _SHARE_COLUMNS)).collect()
    )
    if not cell_stats:
        return days.withColumn("cluster_no", lit(0))
    cells = np.array(sorted(cell_stats))
    centroids = _refine_centroids(
        days, _init_centroids(cells[:, 3:], cells[:, 2], num_clusters), num_clusters
    )
    return days.withColumn("cluster_no", _nearest_centroid(centroids)["number"])


def machine_day_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group machine days into four clusters to identify days with high setup or idle time."""
    return cluster_days(compute_time_shares(load_entries(spark, data_dir)))


def _init_centroids(
    points: np.ndarray, weights: np.ndarray, num_clusters: int
) -> list[list[float]]:
    """Return the centroids from the best of several weighted k-means runs on the grid cells."""
    if len(points) <= num_clusters:
        return points.tolist()
    rng = np.random.default_rng(0)
    results = []
    for _ in range(_NUM_RESTARTS):
        centroids = rng.choice(
            points, num_clusters, replace=False, p=weights / weights.sum()
        )
        for _ in range(_MAX_ITERATIONS):
            distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
            assignments = distances.argmin(axis=1)
            membership = (assignments == np.unique(assignments)[:, None]) * weights
            previous = centroids
            centroids = membership @ points / membership.sum(axis=1, keepdims=True)
            if np.array_equal(previous, centroids):
                break
        results.append((distances.min(axis=1) @ weights, sorted(centroids.tolist())))
    return min(results)[1]


def _refine_centroids(
    days: DataFrame, centroids: list[list[float]], num_clusters: int
) -> list[list[float]]:
    """Run Lloyd's algorithm on all days, seeding any missing cluster at the farthest point."""
    previous = None
    for _ in range(_MAX_ITERATIONS):
        nearest = _nearest_centroid(centroids)
        is_reassigned = (
            nearest["number"] != _nearest_centroid(previous)["number"]
            if previous
            else lit(True)
        )
        clusters = sorted(
            days.groupBy(nearest["number"])
            .agg(
                count("*").alias("size"),
                count_if(is_reassigned).alias("moved"),
                array(*map(avg, _SHARE_COLUMNS)).alias("mean"),
                F.max(array(nearest["distance"], *_SHARE_COLUMNS)).alias("farthest"),
                (F.min(array(*_SHARE_COLUMNS)) != F.max(array(*_SHARE_COLUMNS))).alias(
                    "is_mixed"
                ),
            )
            .collect()
        )
        means = [cluster.mean for cluster in clusters]
        seed_candidates = [cluster.farthest for cluster in clusters if cluster.is_mixed]
        if len(clusters) < num_clusters and seed_candidates:
            previous = None
            centroids = [*means, max(seed_candidates)[1:]]
        elif sum(c.moved for c in clusters) <= _CONVERGENCE_TOLERANCE * sum(
            c.size for c in clusters
        ):
            return centroids
        else:
            previous, centroids = centroids, means
    warnings.warn(
        f"the clusters have not settled after {_MAX_ITERATIONS} passes", stacklevel=2
    )
    return centroids


def _nearest_centroid(centroids: list[list[float]]) -> Column:
    """Return a struct of the nearest centroid's squared ``distance`` and index (``number``)."""
    candidates = []
    for index, centroid in enumerate(centroids):
        distance = sum(
            (col(name) - share) ** 2 for name, share in zip(_SHARE_COLUMNS, centroid)
        )
        candidates.append(
            struct(distance.alias("distance"), lit(index).alias("number"))
        )
    return array_min(array(*candidates))
