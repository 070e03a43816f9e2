"""Behavioural segmentation of shoppers using k-means on standardized activity counts.

Counts are small integers, so millions of users reduce to far fewer distinct points, which are weighted
by user count and clustered. Because k-means is sensitive to initialization, it is first run many times
on a coarse fixed-size grid, and the best result is then refined on the full set of points.
"""

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptrail.functions.events import stage_counts
from shoptrail.operators.graphs import ConvergenceError
from shoptrail.sources.scratch import spooled

COUNTS = ("views", "carts", "purchases", "sessions")

# With four features the grid has at most 17**4 = 83,521 cells.
_GRID_STEPS = 16
_STARTS = 30
_MAX_STEPS = 100

# Refinement converges when at most this fraction of users is reassigned, and fails at the iteration limit.
_SETTLED_SHARE = 0.005
_MAX_REFINEMENTS = 1000


def shopper_counts(events: DataFrame) -> DataFrame:
    """Count views, carts, purchases and distinct sessions per user."""
    sessions = F.count_distinct("user_session").alias("sessions")
    return events.groupBy("user_id").agg(*stage_counts(), sessions)


@dataclass(frozen=True)
class ClusterModel:
    """The mean and standard deviation of each ``log1p`` count, and the standardized cluster centres."""

    means: list[float]
    deviations: list[float]
    centres: list[list[float]]

    def point(self) -> Column:
        """Return a user's standardized feature vector, with zero-variance features set to 0."""
        scales = zip(COUNTS, self.means, self.deviations)
        return F.array(
            *(
                (F.log1p(name) - mean) / stddev if stddev else F.lit(0.0)
                for name, mean, stddev in scales
            )
        )

    def assign(self, shoppers: DataFrame) -> DataFrame:
        """Add the ``cluster_id`` of the nearest centre, including for users not seen in training."""
        points = shoppers.withColumn("point", self.point())
        return points.withColumn(
            "cluster_id", _nearest_centre(self.centres)["cluster"]
        ).drop("point")

    def to_rows(self, spark: SparkSession) -> DataFrame:
        """Serialize the model to a DataFrame with one row per cluster."""
        rows = [
            {
                "cluster_id": index,
                "centre": centre,
                "means": self.means,
                "deviations": self.deviations,
            }
            for index, centre in enumerate(self.centres)
        ]
        return spark.createDataFrame(pa.Table.from_pylist(rows))

    @classmethod
    def from_rows(cls, df: DataFrame) -> "ClusterModel":
        """Deserialize a model from the output of ``to_rows``."""
        rows = sorted(df.collect())
        return cls(rows[0].means, rows[0].deviations, [row.centre for row in rows])


def fit_clusters(shoppers: DataFrame, k: int = 5) -> ClusterModel:
    """Fit ``k`` clusters to the output of ``shopper_counts``, or fewer if there are too few distinct points."""
    log_counts = [F.log1p(name) for name in COUNTS]
    stddevs = (
        F.when(F.max(x) > F.min(x), F.stddev_pop(x)).otherwise(0.0) for x in log_counts
    )
    summary = shoppers.agg(
        F.array(*map(F.avg, log_counts)).alias("means"),
        F.array(*stddevs).alias("spreads"),
        F.array(*map(F.max, log_counts)).alias("highest"),
    ).first()
    if None in summary.means:
        origin = [0.0] * len(COUNTS)
        return ClusterModel(origin, origin, [origin])
    scaler = ClusterModel(summary.means, summary.spreads, [])
    cell = F.array(
        *(
            F.floor(x / (x_max or 1) * _GRID_STEPS)
            for x, x_max in zip(log_counts, summary.highest)
        )
    )
    distinct_counts = shoppers.groupBy(*COUNTS).agg(F.count("*").alias("users"))
    with spooled(
        distinct_counts.select(
            "users", scaler.point().alias("point"), cell.alias("cell")
        )
    ) as points:
        grid = sorted(
            points.groupBy("cell").agg(F.sum("users"), _weighted_centroid()).collect()
        )
        _, weights, grid_points = map(np.array, zip(*grid))
        return replace(
            scaler,
            centres=_refine_centres(points, _init_centres(grid_points, weights, k), k),
        )


def _init_centres(
    grid_points: np.ndarray, weights: np.ndarray, k: int
) -> list[list[float]]:
    """Return the best centres from several weighted k-means++ runs (Arthur and Vassilvitskii, 2007) on the grid."""
    rng = np.random.default_rng(0)

    def squared_distances(centres: np.ndarray) -> np.ndarray:
        return ((grid_points[:, None] - centres) ** 2).sum(axis=2)

    def run_kmeans() -> np.ndarray:
        centres = grid_points[:0]
        sampling_weights = weights
        while len(centres) < min(k, len(grid_points)):
            centres = np.vstack(
                [
                    centres,
                    rng.choice(
                        grid_points, p=sampling_weights / sampling_weights.sum()
                    ),
                ]
            )
            sampling_weights = weights * squared_distances(centres).min(axis=1)
        for _ in range(_MAX_STEPS):
            membership = (
                np.eye(len(centres))[squared_distances(centres).argmin(axis=1)].T
                * weights
            )
            membership = membership[membership.any(axis=1)]
            centres, previous_centres = (
                membership @ grid_points / membership.sum(axis=1, keepdims=True),
                centres,
            )
            if np.array_equal(centres, previous_centres):
                break
        return centres

    runs = (run_kmeans() for _ in range(_STARTS))
    return min(
        runs, key=lambda centres: weights @ squared_distances(centres).min(axis=1)
    ).tolist()


def _refine_centres(
    points: DataFrame, centres: list[list[float]], k: int
) -> list[list[float]]:
    """Run Lloyd's algorithm on all points, seeding missing clusters at the point farthest from any centre."""
    for _ in range(_MAX_REFINEMENTS):
        assignments = points.withColumn("own", _nearest_centre(centres))
        cluster_rows = sorted(
            assignments.groupBy("own.cluster").agg(_weighted_centroid()).collect()
        )
        new_centres = [centre for _, centre in cluster_rows]
        if len(new_centres) < k:
            distances = points.withColumn(
                "gap", _nearest_centre(new_centres)["distance"]
            )
            farthest = distances.orderBy(F.desc("gap"), "point").first()
            if farthest.gap < 1e-24:
                return sorted(new_centres)
            new_centres.append(farthest.point)
        else:
            is_reassigned = (
                _nearest_centre(new_centres)["cluster"] != F.col("own.cluster")
            ).cast("int")
            (reassigned_fraction,) = assignments.agg(
                F.sum(is_reassigned * F.col("users")) / F.sum("users")
            ).first()
            if reassigned_fraction <= _SETTLED_SHARE:
                return sorted(centres)
        centres = new_centres
    raise ConvergenceError(f"the centres still move after {_MAX_REFINEMENTS} steps")


def _weighted_centroid() -> Column:
    weighted_sums = (
        F.sum(F.col("point")[axis] * F.col("users")) for axis in range(len(COUNTS))
    )
    return F.array(*(value / F.sum("users") for value in weighted_sums))


def _nearest_centre(centres: list[list[float]]) -> Column:
    """Return a struct with the squared ``distance`` and ``cluster`` index of the centre nearest to ``point``."""
    distance_exprs = (
        " + ".join(
            f"pow(point[{axis}] - {value!r}D, 2)" for axis, value in enumerate(centre)
        )
        for centre in centres
    )
    struct_exprs = (
        f"struct({expr} AS distance, {index} AS cluster)"
        for index, expr in enumerate(distance_exprs)
    )
    return F.expr(f"array_min(array({', '.join(struct_exprs)}))")
