"""Deterministic k-means clustering that is independent of input partitioning.

MLlib initializes its centres by sampling partitions, so its clusters change when files are rewritten.
Here the initial clusters are equal-sized ranges of the sorted points. Lloyd's algorithm, which never
increases the within-cluster variance, then iterates until the assignments converge.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martwright.operators.numbering import add_running_totals

Centres = Mapping[int, Sequence[float]]

# Round centres so that floating-point summation order across tasks cannot change a cluster assignment.
_CENTRE_DECIMALS = 9


def k_means(
    points: DataFrame, features: Sequence[str], k: int, order_by: Sequence[str]
) -> DataFrame:
    """Add the 1-based ``cluster_id`` of each point's nearest centre and the Euclidean ``distance`` to it.

    ``order_by`` must uniquely identify each point. No cluster is empty, given at least ``k`` distinct points.
    """
    ranked, totals = add_running_totals(points, order_by, _rank=F.lit(1))
    if not totals["_rank"]:
        return points.withColumns({"cluster_id": F.lit(1), "distance": F.lit(0.0)})
    centres = _compute_centres(
        ranked, features, _assign_initial_clusters(totals["_rank"], k)
    )
    seen_centres = []
    # The centres repeat on convergence. Tracking all earlier centres also detects cycles caused by rounding.
    while centres not in seen_centres:
        seen_centres.append(centres)
        centres = _compute_centres(
            ranked, features, _find_nearest_centre(features, centres)["cluster"]
        )
        centres = _reseed_empty_clusters(ranked, features, centres, k)

    nearest = _find_nearest_centre(features, centres)
    return ranked.select(
        *points.columns,
        nearest["cluster"].alias("cluster_id"),
        nearest["distance"].alias("distance"),
    )


def _assign_initial_clusters(point_count: int, k: int) -> Column:
    size, remainder = divmod(point_count, k)
    upper_bounds = (cluster * size + min(cluster, remainder) for cluster in range(1, k))
    return sum(
        ((F.col("_rank") > bound).cast("int") for bound in upper_bounds), F.lit(1)
    )


def _compute_centres(
    points: DataFrame, features: Sequence[str], label: Column
) -> Centres:
    clusters = sorted(points.groupBy(label).agg(*map(F.avg, features)).collect())
    return {
        cluster: [round(mean, _CENTRE_DECIMALS) for mean in means]
        for cluster, *means in clusters
    }


def _reseed_empty_clusters(
    points: DataFrame, features: Sequence[str], centres: Centres, k: int
) -> Centres:
    """Reseed each empty cluster with the point that is farthest from its nearest centre."""
    for cluster in sorted(set(range(1, k + 1)) - set(centres)):
        distance = _find_nearest_centre(features, centres)["distance"]
        candidates = points.filter(
            distance > 10 ** (1 - _CENTRE_DECIMALS) * len(features)
        )
        if (
            farthest := candidates.orderBy(distance.desc(), *features)
            .select(*features)
            .first()
        ):
            centres = {**centres, cluster: list(map(float, farthest))}
    return centres


def _find_nearest_centre(features: Sequence[str], centres: Centres) -> Column:
    """Return the nearest centre's ``distance`` and ``cluster`` as a struct, breaking ties by lowest cluster ID."""

    def build_distance_struct(cluster: int) -> str:
        squared_diffs = (
            f"pow({name} - ({value!r}D), 2)"
            for name, value in zip(features, centres[cluster])
        )
        return f"struct(sqrt({' + '.join(squared_diffs)}) AS distance, {cluster} AS cluster)"

    return F.expr(f"array_min(array({', '.join(map(build_distance_struct, centres))}))")
