"""Deterministic k-means for low-dimensional data that needs only a few passes over the input.

Most iterations run on a coarse histogram of the points. Exact passes on Spark then refine the centres until the
clusters converge. Unlike sample-based initialisation, the result does not depend on how the input is partitioned.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

_RESTARTS = 8
_CONVERGENCE_THRESHOLD = 0.005
# Round centres so that Spark's floating-point summation order cannot change cluster assignments.
_CENTRE_DECIMALS = 9
_MIN_DISTANCE = 1e-8


def with_cluster(
    points_df: DataFrame,
    feature_cols: Sequence[str],
    cell: Column,
    k: int,
    output_col: str,
) -> DataFrame:
    """Add a cluster id from 0 to ``k - 1`` as ``output_col``. No cluster is empty given at least ``k`` distinct points.

    ``cell`` maps nearby points to the same histogram cell and must have bounded cardinality. ``points_df`` is scanned
    several times, so it should be materialized.
    """
    mean_point = F.array(*[F.avg(column) for column in feature_cols]).alias("mean")
    cells = sorted(
        points_df.groupBy(cell.alias("cell"))
        .agg(F.count("*").alias("size"), mean_point)
        .collect()
    )
    if not cells:
        return points_df.withColumn(output_col, F.lit(0))
    centres = _fit_histogram_centres(
        np.array([row.mean for row in cells]), np.array([row.size for row in cells]), k
    )

    prev_centres = None
    while True:
        clusters = _cluster_summaries(
            points_df, feature_cols, centres, prev_centres or centres
        )
        if prev_centres and sum(
            row.moved for row in clusters
        ) <= _CONVERGENCE_THRESHOLD * sum(row.size for row in clusters):
            return points_df.withColumn(
                output_col, _nearest_centre(feature_cols, prev_centres)["cluster"]
            )
        means = [row.mean for row in clusters]
        outlier = max(row.outlier for row in clusters)
        if len(clusters) < k and outlier.distance > _MIN_DISTANCE**2:
            prev_centres = None
            centres = [*means, outlier.point]
        else:
            prev_centres, centres = centres, means


def _nearest_centre(feature_cols: Sequence[str], centres: list[list[float]]) -> Column:
    def squared_distance_sql(centre: list[float]) -> str:
        return " + ".join(
            f"pow({x} - ({c:.{_CENTRE_DECIMALS}f}d), 2)"
            for x, c in zip(feature_cols, centre)
        )

    candidates = [
        f"struct({squared_distance_sql(centre)} AS distance, {i} AS cluster)"
        for i, centre in enumerate(centres)
    ]
    return F.expr(f"array_min(array({', '.join(candidates)}))")


def _cluster_summaries(
    points_df: DataFrame,
    feature_cols: Sequence[str],
    centres: list[list[float]],
    prev_centres: list[list[float]],
) -> list[Row]:
    """Return each non-empty cluster's size, mean, farthest point and count of points reassigned since ``prev_centres``."""
    assigned_df = points_df.select(
        F.array(*feature_cols).alias("point"),
        _nearest_centre(feature_cols, centres).alias("nearest"),
        _nearest_centre(feature_cols, prev_centres)["cluster"].alias("earlier"),
    ).select("point", "earlier", "nearest.*")
    summaries_df = assigned_df.groupBy("cluster").agg(
        F.count("*").alias("size"),
        F.expr("count_if(cluster != earlier)").alias("moved"),
        F.array(*[F.avg(F.col("point")[i]) for i in range(len(feature_cols))]).alias(
            "mean"
        ),
        F.max(F.struct("distance", "point")).alias("outlier"),
    )
    return sorted(summaries_df.collect())


def _fit_histogram_centres(
    cells: np.ndarray, sizes: np.ndarray, k: int
) -> list[list[float]]:
    """Run weighted k-means++ on the histogram several times and return the lowest-cost centres."""
    rng = np.random.default_rng(0)

    def squared_distances(centres: np.ndarray) -> np.ndarray:
        return ((cells[:, None, :] - centres) ** 2).sum(axis=2)

    def fit() -> tuple[float, list[list[float]]]:
        centres = cells[[rng.choice(len(cells), p=sizes / sizes.sum())]]
        while (
            len(centres) < k
            and (seed_weights := sizes * squared_distances(centres).min(axis=1)).any()
        ):
            centres = np.vstack(
                [
                    centres,
                    cells[rng.choice(len(cells), p=seed_weights / seed_weights.sum())],
                ]
            )
        cost = np.inf
        while (
            new_cost := sizes @ (distances := squared_distances(centres)).min(axis=1)
        ) < cost * (1 - 1e-9):
            cost, labels = new_cost, distances.argmin(axis=1)
            cluster_masks = [labels == cluster for cluster in np.unique(labels)]
            centres = np.array(
                [
                    np.average(cells[mask], axis=0, weights=sizes[mask])
                    for mask in cluster_masks
                ]
            )
        return round(cost / sizes.sum(), _CENTRE_DECIMALS), sorted(
            centres.round(_CENTRE_DECIMALS).tolist()
        )

    return min(fit() for _ in range(_RESTARTS))[1]
