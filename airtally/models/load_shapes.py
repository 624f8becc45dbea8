"""Cluster province-days by load shape, the distribution of their requests over the hours.

This is k-means weighted by request count. MLlib's version ignores weights during initialization and
runs only once, so an unknown code with a single request tends to get its own cluster. Here many runs
share each pass over the data, and the run with the lowest cost is selected.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, expr, max_by

from airtally.operators.totals import totals
from airtally.workspace import materialize

_HOURS = 24
# Shapes within this squared distance differ only by rounding error.
_SAME_SHAPE_TOLERANCE = 1e-18


def cluster_daily_load_shapes(
    requests: DataFrame,
    num_clusters: int = 3,
    seed: int = 0,
    num_runs: int = 30,
    tolerance: float = 0.005,
    max_passes: int = 1000,
) -> DataFrame:
    """Return the ``cluster_id`` and Euclidean ``distance`` to that cluster's mean for each province code and day.

    A run converges once the share of rows nearer to another cluster's mean is at most ``tolerance``.
    Raises RuntimeError if any run has not converged after ``max_passes``.
    """
    daily_shapes = materialize(_compute_daily_shapes(requests), "load-shapes")
    centroids = _starting_centres(daily_shapes, num_clusters, num_runs, seed)
    # Rows are assigned to the nearest of ``prev_centroids``, and ``centroids`` are the means of those clusters.
    prev_centroids = centroids.copy()
    costs = np.full(len(centroids), np.inf)
    has_means = np.zeros(len(centroids), bool)
    for _ in range(max_passes):
        active_runs = np.flatnonzero(np.isinf(costs))
        sums, reassigned_share, cost = _reassign_clusters(
            daily_shapes, prev_centroids[active_runs], centroids[active_runs]
        )
        has_converged = has_means[active_runs] & (reassigned_share <= tolerance)
        costs[active_runs[has_converged]] = cost[has_converged]
        if has_converged.all():
            return _assign_clusters(
                daily_shapes, prev_centroids[costs.argmin()], centroids[costs.argmin()]
            )
        active_runs = active_runs[~has_converged]
        prev_centroids[active_runs] = centroids[active_runs]
        centroids[active_runs], has_means[active_runs] = _update_centroids(
            daily_shapes, sums[~has_converged], seed
        )
    raise RuntimeError(f"The clusters have not settled after {max_passes} passes.")


def _compute_daily_shapes(requests: DataFrame) -> DataFrame:
    return (
        totals(requests, "province_code", "day", "hour")
        .groupBy("province_code", "day")
        .agg(
            F.sum("order_count").alias("request_count"),
            expr(
                "map_from_entries(collect_list(struct(int(hour), order_count))) AS by_hour"
            ),
        )
        .withColumn(
            "shape",
            expr(
                "transform(sequence(0, 23), h -> coalesce(by_hour[h], 0) / request_count)"
            ),
        )
        .drop("by_hour")
    )


def _starting_centres(
    daily_shapes: DataFrame, num_clusters: int, num_runs: int, seed: int
) -> np.ndarray:
    """Initialize each run with weighted k-means++.

    If there are too few distinct shapes, the remaining centroids are infinite and their clusters stay empty.
    """
    centroids = np.full((num_runs, num_clusters, _HOURS), np.inf)
    for cluster in range(num_clusters):
        centroids[:, cluster] = _sample_centroids(
            daily_shapes, centroids, seed * num_clusters + cluster
        )
    return centroids


def _sample_centroids(
    daily_shapes: DataFrame, centroids: np.ndarray, seed: int
) -> np.ndarray:
    """Sample one shape per run, weighted by request count times squared distance to the nearest centroid."""

    def sample_per_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            # The squared distance between shapes is at most 2, so use that until there is a centroid.
            distances = np.minimum(
                _squared_distances(_to_matrix(batch["shape"]), centroids).min(axis=2), 2
            )
            priorities = (
                distances
                * (distances > _SAME_SHAPE_TOLERANCE)
                * batch["request_count"].to_numpy()
                / _to_matrix(batch["waits"]).T
            )
            columns = [
                np.arange(len(centroids)),
                priorities.max(axis=1),
                batch["shape"].take(priorities.argmax(axis=1)),
            ]
            yield pa.record_batch(columns, ["attempt", "bid", "shape"])

    uniform_sql = f"(pmod(xxhash64({seed:d}, attempt, province_code, day), {1 << 40}) + 0.5D) / {1 << 40}"
    with_exponential_draws = daily_shapes.withColumn(
        "waits",
        expr(
            f"transform(sequence(1, {len(centroids)}), attempt -> -ln({uniform_sql}))"
        ),
    )
    candidates = with_exponential_draws.mapInArrow(
        sample_per_batch, "attempt long, bid double, shape array<double>"
    ).filter("bid > 0")
    sampled = np.full((len(centroids), _HOURS), np.inf)
    for run, shape in (
        candidates.groupBy("attempt").agg(max_by("shape", "bid")).collect()
    ):
        sampled[run] = shape
    return sampled


def _reassign_clusters(
    daily_shapes: DataFrame, prev_centroids: np.ndarray, centroids: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Reassign rows to their nearest centroids.

    Returns, per run, each new cluster's weighted shape sum and total weight, the share of rows
    reassigned, and the cost before reassignment.
    """

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shapes = _to_matrix(batch["shape"])
            weights = batch["request_count"].to_numpy()
            distances = _squared_distances(shapes, centroids)
            old_labels = _squared_distances(shapes, prev_centroids).argmin(axis=2)
            new_labels = distances.argmin(axis=2)
            member_weights = (
                new_labels[:, None] == np.arange(centroids.shape[1])[:, None]
            ) * weights
            sums = (
                member_weights @ np.column_stack((shapes, np.ones(len(shapes))))
            ).reshape(len(centroids), -1)
            cost = (
                np.take_along_axis(distances, old_labels[..., None], axis=2)[..., 0]
                @ weights
            )
            values = np.column_stack(
                (
                    sums,
                    (old_labels != new_labels).sum(axis=1),
                    np.full(len(centroids), len(shapes)),
                    cost,
                )
            )
            yield pa.record_batch(
                [np.arange(values.size), values.ravel()], ["place", "value"]
            )

    aggregated = np.zeros((len(centroids), centroids.shape[1] * (_HOURS + 1) + 3))
    partials = daily_shapes.mapInArrow(compute_partial_sums, "place long, value double")
    for index, value in partials.groupBy("place").sum("value").collect():
        aggregated.flat[index] = value
    reassigned_count, row_count, cost = aggregated[:, -3:].T
    return (
        aggregated[:, :-3].reshape(*centroids.shape[:2], -1),
        reassigned_count / np.maximum(row_count, 1),
        cost,
    )


def _update_centroids(
    daily_shapes: DataFrame, sums: np.ndarray, seed: int
) -> tuple[np.ndarray, np.ndarray]:
    """Compute the cluster means and reseed each run's first empty cluster with a newly sampled shape.

    Returns the centroids and a per-run flag that is true if no cluster was reseeded.
    """
    weights = sums[..., -1:]
    centroids = np.where(weights > 0, sums[..., :-1] / np.maximum(weights, 1), np.inf)
    is_empty = weights[..., 0] == 0
    has_means = np.ones(len(sums), bool)
    if len(runs_to_reseed := np.flatnonzero(is_empty.any(axis=1))):
        centroids[runs_to_reseed, is_empty[runs_to_reseed].argmax(axis=1)] = sampled = (
            _sample_centroids(daily_shapes, centroids[runs_to_reseed], seed)
        )
        has_means[runs_to_reseed] = np.isinf(sampled[:, 0])
    return centroids, has_means


def _assign_clusters(
    daily_shapes: DataFrame, centroids: np.ndarray, means: np.ndarray
) -> DataFrame:
    @arrow_udf("cluster_id int, distance double")
    def predict_cluster(arrays: pa.Array) -> pa.Array:
        shapes = _to_matrix(arrays)
        labels = _squared_distances(shapes, centroids[None])[0].argmin(axis=1)
        columns = [
            labels.astype(np.int32),
            np.linalg.norm(shapes - means[labels], axis=1),
        ]
        return pa.StructArray.from_arrays(columns, ["cluster_id", "distance"])

    return daily_shapes.withColumn("place", predict_cluster("shape")).select(
        "province_code", "day", "request_count", "place.*"
    )


def _to_matrix(arrays: pa.Array) -> np.ndarray:
    return arrays.flatten().to_numpy().reshape(len(arrays), -1)


def _squared_distances(shapes: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Return squared Euclidean distances, indexed by run, row and cluster."""
    return np.array(
        [
            np.square(shapes[:, None] - run_centroids).sum(axis=2)
            for run_centroids in centroids
        ]
    )
