"""Lloyd's k-means with caller-supplied initial centres.

MLlib's random initialization depends on how the rows are partitioned. These jobs require explicit
initial centres and reproducible results.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pacegrid.functions.numeric import row_sum

Centres = Sequence[Sequence[float]]


@dataclass(frozen=True)
class KMeansResult:
    """Clustering result; ``label`` evaluates to a row's index into ``centres`` and ``sizes``."""

    label: Column
    centres: Centres
    sizes: Sequence[int]


def _squared_distances(columns: Sequence[str], centres: Centres) -> Column:
    def squared_distance(centre: Sequence[float]) -> Column:
        deltas = (
            F.col(name) - value for name, value in zip(columns, centre, strict=True)
        )
        return row_sum(delta * delta for delta in deltas)

    return F.array(*map(squared_distance, centres))


def _argmin(distances: Column) -> Column:
    return (F.array_position(distances, F.array_min(distances)) - 1).cast("int")


def kmeans(
    points_df: DataFrame,
    columns: Sequence[str],
    centres: Centres,
    max_iterations: int = 100,
    tolerance: float = 0.0,
) -> KMeansResult:
    """Iteratively assign rows to the nearest centre and recompute centres as cluster means.

    Ties go to the lowest index, and empty clusters keep their centre. Iteration stops early when no
    assignment changes or the relative cost reduction is below ``tolerance``. Each iteration runs
    one aggregation that collects a row per cluster, so checkpoint ``points_df`` first.
    """
    label, cost, clusters = F.lit(-1), math.inf, {}
    for _ in range(max_iterations):
        distances = _squared_distances(columns, centres)
        old_label, label = label, _argmin(distances)
        cluster_stats_df = points_df.groupBy(label.alias("label")).agg(
            F.array(*map(F.avg, columns)).alias("centre"),
            F.count("*").alias("size"),
            F.count_if(label != old_label).alias("joined"),
            F.sum(F.array_min(distances)).alias("cost"),
        )
        clusters = {row.label: row for row in cluster_stats_df.collect()}
        centres = [
            clusters[i].centre if i in clusters else old_centre
            for i, old_centre in enumerate(centres)
        ]
        old_cost = cost
        cost = sum(row.cost for row in clusters.values())
        converged = not any(row.joined for row in clusters.values())
        if converged or (tolerance and cost > (1 - tolerance) * old_cost):
            break
    sizes = [clusters[i].size if i in clusters else 0 for i in range(len(centres))]
    return KMeansResult(label, centres, sizes)
