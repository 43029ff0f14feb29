"""Spatial analysis of air traffic on latitude/longitude grids."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skytrace.functions.geo import position_to_cell, is_valid_position
from skytrace.operators.components import connected_components
from skytrace.operators.paths import CEILING_FT, below
from skytrace.operators.stored import session_rows
from skytrace.operators.tracks import pair_consecutive_fixes
from skytrace.scratch import materialize

ZOOM_LEVELS = (1, 10, 100)
AIRFIELD_CELLS_PER_DEGREE = 100
AIRSPACE_CELLS_PER_DEGREE = 10
DAMPING = 0.85
RANK_ITERATIONS = 20
ITERATIONS_PER_CHECKPOINT = 5

# The cell itself and the four neighbours that sort after it. Edges are undirected, so the other
# four are covered by their own forward offsets.
_FORWARD_NEIGHBOUR_OFFSETS = ((0, 0), (0, 1), (1, -1), (1, 0), (1, 1))


def low_altitude_heatmap(
    flat: DataFrame,
    ceiling_ft: int = CEILING_FT,
    zoom_levels: Sequence[int] = ZOOM_LEVELS,
) -> DataFrame:
    """Aggregate low-altitude fixes per grid cell at each zoom level (cells per degree)."""
    fixes_by_zoom = below(flat.filter(is_valid_position()), ceiling_ft).withColumn(
        "cells_per_degree", F.explode(F.lit(list(zoom_levels)).cast("array<long>"))
    )
    cell = position_to_cell(F.col("cells_per_degree"))
    cells = fixes_by_zoom.groupBy(
        "cells_per_degree",
        cell["cell_lat"].alias("cell_lat"),
        cell["cell_lng"].alias("cell_lng"),
    )
    return cells.agg(
        F.count("*").alias("fixes"),
        F.count_distinct(F.upper("hex")).alias("aircraft"),
        F.min("alt").alias("lowest"),
        F.avg("alt").alias("mean_alt"),
    )


def label_connected_cells(cells: DataFrame) -> DataFrame:
    """Label each distinct ``cell`` with its ``component``, using 8-connectivity."""
    neighbours = F.array(
        *(
            F.struct(
                (F.col("cell.cell_lat") + lat_offset).alias("cell_lat"),
                (F.col("cell.cell_lng") + lng_offset).alias("cell_lng"),
            )
            for lat_offset, lng_offset in _FORWARD_NEIGHBOUR_OFFSETS
        )
    )
    occupied_cells = cells.select("cell").distinct()
    candidate_edges = occupied_cells.select(
        F.col("cell").alias("a"), F.explode(neighbours).alias("b")
    )
    edges = candidate_edges.join(occupied_cells.toDF("b"), "b", "left_semi")
    return connected_components(edges).withColumnRenamed("node", "cell")


def discover_airfields(
    flat: DataFrame, cells_per_degree: int = AIRFIELD_CELLS_PER_DEGREE
) -> DataFrame:
    """Find clusters of adjacent grid cells where aircraft reported being on the ground."""
    ground_stats = materialize(
        flat.filter(is_valid_position() & (F.col("gnd") != 0))
        .groupBy(
            position_to_cell(cells_per_degree).alias("cell"),
            F.upper("hex").alias("hex"),
        )
        .agg(
            F.count("*").alias("fixes"),
            F.sum("lat").alias("lats"),
            F.sum("lng").alias("lngs"),
        )
    )
    clusters = (
        ground_stats.join(label_connected_cells(ground_stats), "cell")
        .groupBy("component")
        .agg(
            F.min("cell").alias("least"),
            F.count_distinct("cell").alias("cells"),
            F.sum("fixes").alias("fixes"),
            F.count_distinct("hex").alias("aircraft"),
            (F.sum("lats") / F.sum("fixes")).alias("lat"),
            (F.sum("lngs") / F.sum("fixes")).alias("lng"),
        )
    )
    return clusters.select("least.*", "cells", "fixes", "aircraft", "lat", "lng")


def count_cell_transitions(
    flat: DataFrame, cells_per_degree: int = AIRSPACE_CELLS_PER_DEGREE
) -> DataFrame:
    """Count transitions (``weight``) from each ``source`` cell to a different ``target`` cell."""
    cell_pairs = (
        pair_consecutive_fixes(session_rows(flat))
        .rows.filter(F.isnotnull("before"))
        .select(
            position_to_cell(cells_per_degree, "before.lat", "before.lng").alias(
                "source"
            ),
            position_to_cell(cells_per_degree).alias("target"),
        )
    )
    transitions = cell_pairs.filter(F.col("source") != F.col("target"))
    return transitions.groupBy("source", "target").agg(F.count("*").alias("weight"))


def _transition_probabilities(
    edges: DataFrame, teleport_node: Column, damping: float
) -> DataFrame:
    """Compute the ``share`` of each ``source``'s score sent to each ``target`` per iteration.

    Teleport and dangling-node mass is distributed uniformly. The virtual ``teleport_node``
    collects that mass one iteration ahead, which avoids a global sum in each iteration. It has one
    edge to each cell, so its join skew is bounded by the grid size rather than the traffic volume.
    """
    endpoints = edges.selectExpr(
        "stack(2, source, weight, target, NULL) AS (cell, out)"
    )
    cells = materialize(endpoints.groupBy("cell").agg(F.sum("out").alias("leaving")))
    edge_probabilities = edges.join(cells.toDF("source", "leaving"), "source").select(
        "source",
        "target",
        (damping * F.col("weight") / F.col("leaving")).alias("share"),
    )
    to_cells = edge_probabilities.union(
        cells.select(teleport_node, "cell", F.lit(1 / max(cells.count(), 1)))
    )
    teleport_probability = F.when(F.isnull("leaving"), 1.0).otherwise(1 - damping)
    to_teleport_node = (
        to_cells.join(cells.toDF("target", "leaving"), "target")
        .groupBy("source")
        .agg(teleport_node, F.sum(F.col("share") * teleport_probability))
    )
    return to_cells.union(to_teleport_node)


def rank_cells(
    edges: DataFrame, iterations: int = RANK_ITERATIONS, damping: float = DAMPING
) -> DataFrame:
    """Compute each cell's PageRank ``score`` from :func:`count_cell_transitions`; scores sum to 1."""
    teleport_node = F.expr(
        "named_struct('cell_lat', bigint(NULL), 'cell_lng', bigint(NULL))"
    )
    transitions = materialize(
        _transition_probabilities(materialize(edges), teleport_node, damping)
    )
    # The teleport node's outgoing edges give every cell the same initial score.
    scores = transitions.filter(F.col("source") == teleport_node).select(
        "target", "share"
    )
    for iteration in range(iterations):
        if iteration and iteration % ITERATIONS_PER_CHECKPOINT == 0:
            scores = materialize(scores)
        # A sort-merge join keeps both sides partitioned by cell: one shuffle per iteration.
        contributions = transitions.join(
            scores.toDF("source", "score").hint("merge"), "source"
        )
        scores = contributions.groupBy("target").agg(
            F.sum(F.col("score") * F.col("share"))
        )
    return (
        scores.toDF("cell", "score")
        .filter(F.col("cell") != teleport_node)
        .select("cell.*", "score")
    )
