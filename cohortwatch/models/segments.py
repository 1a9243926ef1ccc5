"""Segment students by engagement using k-means on counts of live sessions, recordings and deliveries.

Ten sessions and ten assignments yield only 726 distinct points. Spark counts the students at each
point in one pass, and clustering iterates over these weighted points instead of the full roster.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from cohortwatch.course import STANDARD_PROGRAMME, Programme
from cohortwatch.functions.sql import exprs
from cohortwatch.operators.logs import Logs
from cohortwatch.operators.progress import with_progress
from cohortwatch.runtime import collect_count_matrix, literal_table, materialize

COORDINATES = {"n_live": "live", "n_recorded": "recorded", "n_delivered": "delivered"}


class Segmentation(NamedTuple):
    """Each student's coordinates and `segment`, and each segment's centroid and size."""

    students: DataFrame
    centres: DataFrame


def engagement_segments(
    roster: DataFrame,
    logs: Logs,
    programme: Programme = STANDARD_PROGRAMME,
    n_segments: int = 4,
) -> Segmentation:
    """Cluster the roster, starting from equal-width bins of items completed. The fit is never worse than the bins."""
    count_exprs = [
        f"size({itemset}) AS {name}" for name, itemset in COORDINATES.items()
    ]
    students = materialize(
        with_progress(roster.select("id"), logs, programme).selectExpr(
            "id", *count_exprs
        ),
        "points",
    )
    point_counts = collect_count_matrix(students.groupBy(*COORDINATES).count())

    points = point_counts[:, :-1]
    weights = point_counts[:, -1]
    n_items = max(programme.sessions + programme.assignments, 1)
    initial_labels = np.minimum(
        points.sum(axis=1) * n_segments // n_items, n_segments - 1
    )
    labelled_points = literal_table(
        roster.sparkSession,
        np.column_stack(
            [
                point_counts,
                weighted_k_means(points, weights, initial_labels, n_segments),
            ]
        ).tolist(),
        ", ".join(
            [*(f"{name} int" for name in COORDINATES), "n bigint", "segment int"]
        ),
    )
    centroid_exprs = [f"sum(n * {name}) / sum(n) AS {name}" for name in COORDINATES]
    return Segmentation(
        students.join(broadcast(labelled_points), list(COORDINATES)).select(
            "id", *COORDINATES, "segment"
        ),
        labelled_points.groupBy("segment").agg(
            *exprs(*centroid_exprs, "sum(n) AS n_students")
        ),
    )


def weighted_k_means(
    points: np.ndarray, weights: np.ndarray, initial_labels: np.ndarray, k: int
) -> np.ndarray:
    """Run Lloyd's algorithm on distinct weighted points, from `initial_labels` until no label changes.

    An empty cluster is reseeded with the highest-cost point, so all clusters are used if there are enough points.
    """
    labels = initial_labels.copy()
    indices = np.arange(len(points))
    while len(points):
        distances = np.full((len(points), k), np.inf)
        for label in np.unique(labels):
            centroid = np.average(
                points[labels == label], axis=0, weights=weights[labels == label]
            )
            distances[:, label] = ((points - centroid) ** 2).sum(axis=1)
        assigned_distances = distances[indices, labels]
        empty_clusters = np.setdiff1d(np.arange(k), labels)
        reassign_mask = distances.min(axis=1) < assigned_distances - 1e-12
        if len(empty_clusters) and assigned_distances.max() > 0:
            labels[np.argmax(assigned_distances * weights)] = empty_clusters[0]
        elif reassign_mask.any():
            labels[reassign_mask] = distances[reassign_mask].argmin(axis=1)
        else:
            break
    return labels
