"""Route similarity search: match each session to another aircraft's session with a similar route.

A route is a set of grid cells, compared by Jaccard similarity. Identical routes are deduplicated
into one *shape*, regardless of how many sessions share them. Shapes are then sorted by each of
several MinHash bands (Bawa, Condie and Ganesan, "LSH forest", 2005). More similar shapes share
longer hash prefixes and sort closer together, regardless of traffic density. In each sort order, a
shape is compared exactly with only its two nearest neighbours from other aircraft, so the cost is
linear in the number of shapes.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skytrace.functions.geo import grid_index, is_valid_position
from skytrace.operators.stored import SESSION_KEY, session_rows
from skytrace.operators.timeline import Timeline, following, latest, previous, upcoming
from skytrace.scratch import materialize

CELLS_PER_DEGREE = 10
MIN_CELLS = 5
MIN_SIMILARITY = 0.6
BANDS = 24
HASHES_PER_BAND = 8

_HASH_SLICE_BITS = 20


def build_session_routes(flat: DataFrame, min_cells: int = MIN_CELLS) -> DataFrame:
    """Collect each session's sorted, distinct grid ``cells``.

    The array size is bounded by the grid rather than by message volume.
    """
    cell = F.shiftleft(grid_index("lat", CELLS_PER_DEGREE), 32) + grid_index(
        "lng", CELLS_PER_DEGREE
    )
    routes = (
        session_rows(flat)
        .filter(is_valid_position())
        .withColumn("cell", cell)
        .groupBy(*SESSION_KEY)
        .agg(F.sort_array(F.collect_set("cell")).alias("cells"))
    )
    eligible_routes = routes.filter(F.size("cells") >= min_cells)
    return eligible_routes.select(F.struct(*SESSION_KEY).alias("session"), "cells")


def deduplicate_routes(routes: DataFrame) -> DataFrame:
    """Return distinct routes with their minimum (``shape``) and maximum (``twin``) session keys.

    ``owner`` is the only aircraft that flew the route, or null if several did.
    """
    shapes = routes.groupBy("cells").agg(
        F.min("session").alias("shape"), F.max("session").alias("twin")
    )
    return shapes.withColumn(
        "owner", F.expr("if(shape.hex = twin.hex, shape.hex, NULL)")
    )


def _select_best_matches(
    candidates: DataFrame, shapes: DataFrame, threshold: float
) -> DataFrame:
    """Select the ``best`` candidate per ``shape``, as a struct of similarity and session."""
    other_shapes = shapes.select(
        F.col("shape").alias("other"), "twin", F.col("cells").alias("theirs")
    )
    pairs = (
        candidates.select("shape", "other")
        .distinct()
        .join(shapes.drop("twin"), "shape")
    )
    intersection_size = F.size(F.array_intersect("cells", "theirs"))
    scored_match = F.struct(
        (
            intersection_size / (F.size("cells") + F.size("theirs") - intersection_size)
        ).alias("similarity"),
        F.expr("if(other.hex != owner, other, twin)").alias("match"),
    )
    best_matches = (
        pairs.join(other_shapes, "other")
        .groupBy("shape")
        .agg(F.max(scored_match).alias("best"))
    )
    return best_matches.filter(F.col("best.similarity") >= threshold)


def _minhash_signature(band: Column) -> Column:
    def min_hash(hash_index: Column) -> Column:
        return F.array_min(
            F.transform("cells", lambda cell: F.hash(cell, band, hash_index))
        )

    return F.transform(F.sequence(F.lit(1), F.lit(HASHES_PER_BAND)), min_hash)


def find_lsh_candidates(shapes: DataFrame, num_bands: int = BANDS) -> DataFrame:
    """Pair each single-aircraft ``shape`` with up to two shapes from other aircraft per band."""
    banded = shapes.withColumn(
        "band", F.explode(F.sequence(F.lit(1), F.lit(num_bands)))
    )
    hashes = F.col("hashes")
    signatures = banded.select(
        "shape", "owner", "band", _minhash_signature(F.col("band")).alias("hashes")
    )
    shape_with_owner = F.struct("owner", "shape")

    def shape_if_other_owner(neighbour: str) -> Column:
        return F.expr(f"if({neighbour}.owner <=> owner, NULL, {neighbour}.shape)")

    ordered = Timeline.of(
        materialize(signatures).withColumn("bucket", hashes[0]),
        ["band", "bucket"],
        ["hashes", "shape"],
        F.shiftright(hashes[1], _HASH_SLICE_BITS),
    )
    with_neighbours = ordered.annotate(
        before=previous(shape_with_owner), after=following(shape_with_owner)
    ).annotate(
        left=latest(shape_if_other_owner("before")),
        right=upcoming(shape_if_other_owner("after")),
    )
    candidates = F.explode(F.array_compact(F.array("left", "right")))
    return with_neighbours.rows.dropna(subset="owner").select(
        "shape", candidates.alias("other")
    )


def find_similar_routes(
    flat: DataFrame, threshold: float = MIN_SIMILARITY, num_bands: int = BANDS
) -> DataFrame:
    """Find each session's approximate best match with a similarity of at least ``threshold``.

    Reported similarities are exact, but a few matches may be missed. Increase ``num_bands`` to
    improve recall.
    """
    routes = materialize(build_session_routes(flat))
    shapes = materialize(deduplicate_routes(routes))
    best_matches = _select_best_matches(
        find_lsh_candidates(shapes, num_bands), shapes, threshold
    )

    matched_shapes = shapes.join(best_matches, "shape", "left").filter(
        "owner IS NULL OR best IS NOT NULL"
    )
    match = F.coalesce(
        "best.match", F.expr("if(shape.hex != session.hex, shape, twin)")
    )
    return routes.join(matched_shapes, "cells").select(
        "session.*",
        match["hex"].alias("match_hex"),
        match["sessionid"].alias("match_sessionid"),
        F.coalesce("best.similarity", F.lit(1.0)).alias("similarity"),
    )
