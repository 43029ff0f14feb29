"""Douglas-Peucker simplification of paths of any length.

The algorithm splits a *span* at its farthest vertex and processes the halves independently. Spans
too long for one task are split with Spark aggregations, and the rest are simplified in NumPy. Both
implementations pick the same vertices, so the result does not depend on the span size threshold.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType

from skytrace.operators.stored import SESSION_KEY, session_rows
from skytrace.operators.timeline import Timeline, running_sum
from skytrace.operators.tracks import pair_consecutive_fixes
from skytrace.scratch import materialize, replace_materialized

TOLERANCE_DEGREES = 0.001
MAX_SPAN_VERTICES = 500_000
# Distances within this tolerance are treated as equal; ties resolve to the earliest vertex.
TIE_TOLERANCE = 1e-12

_SPAN_KEY = [*SESSION_KEY, "span"]


def douglas_peucker_mask(
    x: np.ndarray, y: np.ndarray, sizes: np.ndarray, tolerance: float
) -> np.ndarray:
    """Return a boolean mask of the vertices to keep in concatenated paths of the given ``sizes``.

    Each iteration is vectorized over the remaining spans of all paths.
    """
    last = np.cumsum(sizes) - 1
    first = last - sizes + 1
    mask = np.zeros(len(x), dtype=bool)
    mask[first] = mask[last] = True
    while (has_interior := last - first > 1).any():
        first = first[has_interior]
        last = last[has_interior]
        counts = last - first - 1
        offsets = np.cumsum(counts) - counts
        a = np.repeat(first, counts)
        b = np.repeat(last, counts)
        interior = a + 1 + np.arange(len(a)) - np.repeat(offsets, counts)

        dx = x[b] - x[a]
        dy = y[b] - y[a]
        px = x[interior] - x[a]
        py = y[interior] - y[a]
        length_sq = dx * dx + dy * dy
        projection = np.divide(
            px * dx + py * dy, length_sq, out=np.zeros_like(px), where=length_sq > 0
        )
        projection = projection.clip(0, 1)
        distance = np.hypot(px - projection * dx, py - projection * dy)

        max_distance = np.maximum.reduceat(distance, offsets)
        is_farthest = distance >= np.repeat(max_distance, counts) - TIE_TOLERANCE
        should_split = max_distance > tolerance + TIE_TOLERANCE
        pivot = np.minimum.reduceat(np.where(is_farthest, interior, len(x)), offsets)[
            should_split
        ]
        mask[pivot] = True
        first = np.concatenate([first[should_split], pivot])
        last = np.concatenate([pivot, last[should_split]])
    return mask


def _keep_flags(vertices_col: str, tolerance: float) -> Column:
    @F.arrow_udf(ArrayType(BooleanType()))
    def compute_mask(lngs: pa.Array, lats: pa.Array) -> pa.Array:
        sizes = lngs.value_lengths().to_numpy()
        mask = douglas_peucker_mask(
            lngs.flatten().to_numpy(), lats.flatten().to_numpy(), sizes, tolerance
        )
        return pa.ListArray.from_arrays(np.insert(np.cumsum(sizes), 0, 0), mask)

    return compute_mask(f"{vertices_col}.lng", f"{vertices_col}.lat")


def _distance_to_chord() -> Column:
    """Return the planar distance from ``vertex`` to the segment between ``first`` and ``last``."""
    dx, dy, px, py = (
        F.col(f"{point}.{axis}") - F.col(f"first.{axis}")
        for point in ("last", "vertex")
        for axis in ("lng", "lat")
    )
    projection = F.try_divide(px * dx + py * dy, dx * dx + dy * dy)
    projection = F.least(F.greatest(projection, F.lit(0.0)), F.lit(1.0))
    return F.hypot(px - projection * dx, py - projection * dy)


def _build_vertices(flat: DataFrame) -> Timeline:
    """Build one span of numbered vertices per session, dropping consecutive duplicate positions."""
    columns = F.lit(1).cast("long").alias("span"), F.struct("seq", "lat", "lng").alias(
        "vertex"
    )
    return (
        pair_consecutive_fixes(session_rows(flat))
        .transform(
            lambda df: df.filter("NOT (before.lat <=> lat AND before.lng <=> lng)")
        )
        .annotate(seq=running_sum(F.lit(1)))
        .transform(lambda df: df.select(*SESSION_KEY, *columns))
    )


def _find_long_spans(vertices: DataFrame, span_vertices: int) -> DataFrame:
    spans = vertices.groupBy(*_SPAN_KEY).agg(
        F.min("vertex").alias("first"), F.max("vertex").alias("last")
    )
    return spans.filter(F.col("last.seq") - F.col("first.seq") >= max(span_vertices, 2))


def _split_spans(vertices: DataFrame, spans: DataFrame, tolerance: float) -> DataFrame:
    """Split each of ``spans`` at its farthest vertex and return the vertices with new span IDs.

    The pivot belongs to both halves. A span within tolerance keeps only its endpoints, as separate
    spans. Per-span aggregates are materialized so Spark knows their size and avoids a vertex shuffle.
    """
    with_distance = vertices.join(spans, _SPAN_KEY).withColumn(
        "distance", _distance_to_chord()
    )
    max_distances = materialize(
        with_distance.groupBy(*_SPAN_KEY).agg(F.max("distance").alias("farthest"))
    )
    pivots = materialize(
        with_distance.join(
            max_distances.filter(F.col("farthest") > tolerance + TIE_TOLERANCE),
            _SPAN_KEY,
        )
        .filter(F.col("distance") >= F.col("farthest") - TIE_TOLERANCE)
        .groupBy(*_SPAN_KEY)
        .agg(F.min("vertex.seq").alias("pivot"))
    )
    seq = F.col("vertex.seq")
    # A span's ID is the seq of its first vertex. Isolated endpoints use -seq to avoid collisions.
    new_span_ids = (
        F.when(seq < F.col("pivot"), F.array("span"))
        .when(seq == F.col("pivot"), F.array("span", "pivot"))
        .when(seq > F.col("pivot"), F.array("pivot"))
        .when((seq == F.col("first.seq")) | (seq == F.col("last.seq")), F.array(-seq))
    )
    with_pivot = with_distance.join(pivots, _SPAN_KEY, "left")
    return with_pivot.select(
        *SESSION_KEY, F.explode(new_span_ids).alias("span"), "vertex"
    )


def simplify_paths(
    flat: DataFrame,
    tolerance: float = TOLERANCE_DEGREES,
    span_vertices: int = MAX_SPAN_VERTICES,
) -> DataFrame:
    """Return the vertices of each session's path, simplified to within ``tolerance`` degrees."""

    def split_long_spans(vertices: DataFrame) -> DataFrame:
        pending = materialize(vertices)
        completed = pending.limit(0)
        while not (
            long_spans := materialize(_find_long_spans(pending, span_vertices))
        ).isEmpty():
            completed = completed.union(
                materialize(pending.join(long_spans, _SPAN_KEY, "left_anti"))
            )
            pending = replace_materialized(
                pending, _split_spans(pending, long_spans, tolerance)
            )
        return completed.union(pending)

    paths = _build_vertices(flat).transform_long(split_long_spans, over=span_vertices)
    spans = paths.rows.groupBy(*_SPAN_KEY).agg(
        F.sort_array(F.collect_list("vertex")).alias("vertex")
    )
    flagged = spans.withColumn("keep", _keep_flags("vertex", tolerance))
    simplified = flagged.select(
        *SESSION_KEY, F.inline(F.arrays_zip("vertex", "keep"))
    ).filter("keep")
    return simplified.select(*SESSION_KEY, "vertex.*").distinct()
