"""Exact nearest-neighbour search and distance clustering on the sphere, without a cross join.

Points have ``x``, ``y`` and ``z`` columns from ``functions.geo.to_cartesian``. Each cubic grid cell
is summarized by a bounding box and one representative point. These give a lower and an upper bound
on the distance to the cell's nearest point, so most cells can be pruned without being scanned.

Vectors are stored as three columns with a common prefix, which Spark handles faster than structs.
"""

import math
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from pacegrid.functions.geo import EARTH_RADIUS_M, chord_to_arc_length
from pacegrid.functions.numeric import row_sum
from pacegrid.operators.components import with_component_aggregates
from pacegrid.storage import materialize

AXES = ("x", "y", "z")

# Cells with at most this many points are scanned directly; larger ones are subdivided first.
LEAF_SIZE = 48

# Cell widths in metres, from continent scale down to a millimetre, shrinking 4x per level.
_CELL_WIDTHS = [4.0**power for power in range(11, -6, -1)]

# Number of grid levels between early exits for candidates that have reached a leaf cell.
_LEVELS_PER_EXIT = 4

# Tolerance for floating-point error in the bounds, which are accurate to nanometres.
_ROUNDING_TOLERANCE_M = 1e-6

_CELL_AGGREGATORS = {"low_": F.min, "high_": F.max, "member_": F.first}


def _axis_names(prefix: str) -> list[str]:
    return [prefix + axis for axis in AXES]


def _axis_columns(prefix: str) -> list[Column]:
    return [F.col(name) for name in _axis_names(prefix)]


def _euclidean_norm(components: Iterable[Column]) -> Column:
    return F.sqrt(row_sum(component * component for component in components))


def _chord_distance(prefix_a: str, prefix_b: str) -> Column:
    return _euclidean_norm(
        a - b for a, b in zip(_axis_columns(prefix_a), _axis_columns(prefix_b))
    )


def _box_distance(low_a: str, high_a: str, low_b: str, high_b: str) -> Column:
    """Return the distance between two bounding boxes, given their corners' column prefixes."""
    bounds = zip(*map(_axis_columns, (low_a, high_a, low_b, high_b)))
    return _euclidean_norm(
        F.greatest(a0 - b1, b0 - a1, F.lit(0.0)) for a0, a1, b0, b1 in bounds
    )


def _cell_aggregates() -> list[Column]:
    coord_aggs = (
        agg_fn(x).alias(prefix + x)
        for prefix, agg_fn in _CELL_AGGREGATORS.items()
        for x in AXES
    )
    return [F.count("*").alias("points"), *coord_aggs]


def _cell_key(width: Column | float) -> Column:
    """Hash a point's grid cell. Collisions are harmless: those cells are searched together."""
    return F.xxhash64(*(F.floor(F.col(axis) / width) for axis in AXES))


def _assign_cells(targets: DataFrame, widths: Sequence[float]) -> DataFrame:
    """Return one row per target and ``width``, with its cell (``child``) and parent (``cell``)."""
    width = F.col("width")
    per_width = targets.withColumn("width", F.explode(F.lit(list(widths))))
    return per_width.withColumns(
        {"cell": _cell_key(width * 4), "child": _cell_key(width)}
    )


def _select_cell_widths(
    targets: DataFrame, group_col: str, leaf_size: int
) -> list[float]:
    """Choose the cell widths to search, or none if every group fits in a single leaf.

    Widths run from a level where every group has few cells to one where every cell has few targets.
    """
    if targets.groupBy(group_col).count().filter(F.col("count") > leaf_size).isEmpty():
        return []
    level_stats = (
        _assign_cells(targets, _CELL_WIDTHS)
        .groupBy("width", group_col, "child")
        .count()
        .groupBy("width", group_col)
        .agg(F.count("*").alias("cells"), F.max("count").alias("fullest"))
        .groupBy("width")
        .agg(F.max("cells").alias("cells"), F.max("fullest").alias("fullest"))
        .collect()
    )
    coarsest = min(
        (row.width for row in level_stats if row.cells <= leaf_size),
        default=_CELL_WIDTHS[0],
    )
    finest = max(
        (row.width for row in level_stats if row.fullest <= leaf_size), default=0
    )
    return [
        width for width in _CELL_WIDTHS if min(finest, coarsest) <= width <= coarsest
    ]


def _find_candidate_pairs(
    probes: DataFrame,
    targets: DataFrame,
    group_col: str,
    probe_window: WindowSpec,
    leaf_size: int,
) -> DataFrame:
    """Join each probe to the targets in the leaf cells that may contain its nearest neighbour.

    A probe's search radius (``reach``) shrinks to the distance to the nearest representative seen
    so far, plus a tolerance (``slack``). At each level, its candidate cells are replaced by their
    children, and those outside the radius are pruned.
    """
    member_aliases = dict(zip(AXES, _axis_names("member_")))
    widths = _select_cell_widths(targets, group_col, leaf_size)
    if not widths:
        return probes.join(targets.withColumnsRenamed(member_aliases), group_col)
    by_cell = _assign_cells(targets, widths).groupBy(
        "width", group_col, "cell", "child"
    )
    cells = materialize(by_cell.agg(*_cell_aggregates()), "width")

    def join_leaf_targets(leaves: DataFrame, width: float) -> DataFrame:
        keyed_targets = targets.withColumn("cell", _cell_key(width)).withColumnsRenamed(
            member_aliases
        )
        return leaves.join(keyed_targets, [group_col, "cell"])

    within_radius = _box_distance("", "", "low_", "high_") <= F.col("reach")
    new_radius = F.least(
        "reach",
        F.min(_chord_distance("", "member_")).over(probe_window) + F.col("slack"),
    )
    candidates = probes
    join_keys = [group_col]
    pairs = []
    for depth, width in enumerate(widths, 1):
        candidates = (
            candidates.drop("points")
            .join(cells.filter(F.col("width") == width), join_keys)
            .filter(within_radius)
            .withColumn("reach", new_radius)
            .filter(within_radius)
            .select(*probes.columns, "points", F.col("child").alias("cell"))
        )
        join_keys = [group_col, "cell"]
        if depth % _LEVELS_PER_EXIT == 0 and depth + 1 < len(widths):
            candidates = materialize(candidates)
            pairs.append(
                join_leaf_targets(
                    candidates.filter(F.col("points") <= leaf_size), width
                )
            )
            candidates = candidates.filter(F.col("points") > leaf_size)
    return reduce(
        DataFrame.unionByName, pairs, join_leaf_targets(candidates, widths[-1])
    )


def find_nearest_targets(
    probes: DataFrame,
    probe_id: str,
    targets: DataFrame,
    target_id: str,
    group_col: str,
    tie_m: float = 0.0,
    leaf_size: int = LEAF_SIZE,
) -> DataFrame:
    """Find each probe's nearest target in the same group, with its great-circle ``distance_m``.

    Targets within ``tie_m`` of the minimum distance are tied; the smallest ``target_id`` is chosen.
    ``probes`` must be unique on ``probe_id`` and ``group_col``. The search distance is unbounded.
    """
    targets = materialize(
        targets.groupBy(group_col, *AXES).agg(F.min(target_id).alias(target_id))
    )
    probe_window = Window.partitionBy(probe_id, group_col)
    initial_probes = probes.select(probe_id, group_col, *AXES).withColumns(
        {"reach": F.lit(math.inf), "slack": F.lit(tie_m + _ROUNDING_TOLERANCE_M)}
    )
    chord = _chord_distance("", "member_")
    return (
        _find_candidate_pairs(
            initial_probes, targets, group_col, probe_window, leaf_size
        )
        .filter(chord <= F.col("reach"))
        .select(
            probe_id,
            group_col,
            target_id,
            chord_to_arc_length(chord).alias("distance_m"),
        )
        .withColumn("least", F.min("distance_m").over(probe_window))
        .filter(F.col("distance_m") <= F.col("least") + tie_m)
        .groupBy(probe_id, group_col)
        .agg(F.min(target_id).alias(target_id), F.min("distance_m").alias("distance_m"))
    )


def _find_nearby_cell_pairs(
    cells: DataFrame, group_col: str, radius: float
) -> DataFrame:
    """Return the pairs of cells ``a`` and ``b`` whose bounding boxes are within ``radius``.

    Cells are narrower than ``radius`` and are joined on blocks of width ``4 * radius``, so the
    number of candidates per cell is bounded regardless of how many points it contains.
    """
    block_width = 4 * radius
    cell_struct = F.struct(*cells.columns)
    block_keys = (
        F.floor(low / block_width).alias(axis)
        for axis, low in zip(AXES, _axis_columns("low_"))
    )
    right = cells.select(group_col, cell_struct.alias("b"), *block_keys)
    left = cells.select(group_col, cell_struct.alias("a"))
    for axis, low, high in zip(AXES, _axis_columns("a.low_"), _axis_columns("a.high_")):
        blocks = F.sequence(
            F.floor((low - 2 * radius) / block_width),
            F.floor((high + radius) / block_width),
        )
        left = left.withColumn(axis, F.explode(blocks))
    within_radius = _box_distance("a.low_", "a.high_", "b.low_", "b.high_") <= radius
    return left.join(right, [group_col, *AXES]).filter(
        (F.col("a.node") < F.col("b.node")) & within_radius
    )


def cluster_by_distance(
    points: DataFrame,
    point_id: str,
    group_col: str,
    radius_m: float,
    leaf_size: int = LEAF_SIZE,
) -> DataFrame:
    """Run single-linkage clustering per group, linking points at most ``radius_m`` apart.

    Adds ``cluster_id`` (the cluster's smallest ``point_id``) and ``cluster_size``. Cells are sized
    so that all points in a cell are connected, leaving only edges between cells to find. Comparing
    representative points resolves most cell pairs; the rest use a nearest-neighbour search from
    the smaller cell's points into the larger cell.
    """
    if radius_m <= 0:
        raise ValueError("The radius must be positive")
    max_chord = (
        2 * EARTH_RADIUS_M * math.sin(min(radius_m / EARTH_RADIUS_M, math.pi) / 2)
    )
    grid_cols = {
        f"cell_{axis}": F.floor(F.col(axis) / (max_chord / math.sqrt(3)))
        for axis in AXES
    }
    cell_keys = [group_col, *grid_cols]
    gridded = materialize(points.withColumns(grid_cols))
    cells = materialize(
        gridded.groupBy(*cell_keys).agg(
            F.min(point_id).alias("node"), *_cell_aggregates()
        )
    )

    by_size = [F.struct(f"{side}.points", f"{side}.node") for side in "ab"]
    pairs = materialize(
        _find_nearby_cell_pairs(
            cells, group_col, max_chord + _ROUNDING_TOLERANCE_M
        ).select(
            F.least(*by_size)["node"].alias("node"),
            F.greatest(*by_size)["node"].alias("other"),
            (_chord_distance("a.member_", "b.member_") <= max_chord).alias("linked"),
        )
    )
    edges = pairs.filter("linked").drop("linked")
    unresolved = pairs.filter(~F.col("linked"))
    if not unresolved.isEmpty():
        members = gridded.join(cells.select(*cell_keys, "node"), cell_keys)
        probes = members.join(unresolved, "node").withColumn(
            "probe", F.struct(point_id, "node")
        )
        targets = members.withColumnRenamed("node", "other").join(
            unresolved, "other", "left_semi"
        )
        nearest = find_nearest_targets(
            probes, "probe", targets, point_id, "other", leaf_size=leaf_size
        )
        new_edges = nearest.filter(F.col("distance_m") <= radius_m).select(
            "probe.node", "other"
        )
        edges = edges.unionByName(new_edges)

    aggs = F.min("node").alias("cluster_id"), F.sum("points").alias("cluster_size")
    clusters = with_component_aggregates(
        cells.select(*cell_keys, "node", "points"), "node", edges, *aggs
    )
    return gridded.join(clusters, cell_keys).select(
        *points.columns, "cluster_id", "cluster_size"
    )
