"""Map layers in well-known text (WKT): full flight paths and low-altitude segments."""

import datetime
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skytrace.functions import wkt
from skytrace.functions.fields import icao24, is_non_empty, session_id
from skytrace.functions.geo import has_position, is_mappable_position, wrap_degrees
from skytrace.operators.timeline import Timeline, previous
from skytrace.scratch import materialize

TOP_PATHS = 100
CEILING_FT = 6500

AIRCRAFT_LABELS = ("operator", "manufacturername", "model")
PATH_COLUMNS = (
    "icao24",
    "sessionid",
    "operator",
    "lowest",
    "manufacturername",
    "model",
    "flightpath",
    "path_length",
)
_TRACK_KEY = ("dmg", "icao24", "sessionid")


def filter_by_day(flat: DataFrame, day: datetime.date) -> DataFrame:
    return flat.filter(F.col("dmg") == day)


def below(df: DataFrame, ceiling_ft: int = CEILING_FT) -> DataFrame:
    """Return rows with an altitude strictly below ``ceiling_ft``."""
    return df.filter(F.col("alt") < ceiling_ft)


def find_invalid_positions(df: DataFrame) -> DataFrame:
    """Return rows that have both coordinates but cannot be mapped."""
    return df.filter(has_position() & ~is_mappable_position())


def get_drawable_points(df: DataFrame) -> DataFrame:
    """Return rows with a mappable position, with ``lng`` wrapped."""
    return df.filter(is_mappable_position()).withColumn("lng", wrap_degrees("lng"))


def get_aircraft_with_operator(registry: DataFrame) -> DataFrame:
    """Count registry rows with a known operator as ``listings``, per ``icao24`` and label set."""
    with_operator = registry.filter(is_non_empty("operator"))
    return with_operator.groupBy("icao24", *AIRCRAFT_LABELS).agg(
        F.count("*").alias("listings")
    )


def aggregate_tracks(points: DataFrame) -> DataFrame:
    """Compute the number of ``points`` and ``lowest`` altitude per day, aircraft and session."""
    return points.groupBy("dmg", icao24(), "sessionid").agg(
        F.count("*").alias("points"), F.min("alt").alias("lowest")
    )


def aggregate_paths(points: DataFrame, aircraft: DataFrame) -> DataFrame:
    """Compute ``path_length`` and ``lowest`` per day, session and aircraft label set.

    ``aircraft`` is the output of :func:`get_aircraft_with_operator`. Each point counts once per
    matching registry row. Multiplying the counts reproduces this fan-out while joining one row per
    session rather than one per point.
    """
    paths = aggregate_tracks(points).join(aircraft, "icao24")
    path_length = F.col("points") * F.col("listings")
    return paths.select(
        *_TRACK_KEY, *AIRCRAFT_LABELS, "lowest", path_length.alias("path_length")
    )


def path_ranking() -> list[Column]:
    return [
        F.desc("path_length"),
        *map(F.asc, ("sessionid", "icao24", *AIRCRAFT_LABELS)),
    ]


def get_candidate_aircraft(registry: DataFrame, limit: int) -> DataFrame:
    """Prune :func:`get_aircraft_with_operator` to the top ``limit`` label sets per aircraft.

    A session's paths rank in the same order as its aircraft's label sets, so lower-ranked label
    sets can never appear in the top ``limit`` paths.
    """
    rank_window = Window.partitionBy("icao24").orderBy(
        F.desc("listings"), *AIRCRAFT_LABELS
    )
    ranked = get_aircraft_with_operator(registry).withColumn(
        "rank", F.row_number().over(rank_window)
    )
    return ranked.filter(F.col("rank") <= limit).drop("rank")


def time_of_day_bucket() -> Column:
    """Return the ten-minute bucket of ``tmg``, preserving string order even for invalid times."""
    return F.substring("tmg", 1, len("HH:m"))


def build_track_geometries(points: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Build one day's ``flightpath`` per key, with points ordered by ``tmg``, ``lng`` and ``lat``.

    Sorting, formatting and removing consecutive duplicates happen per ten-minute bucket, so only
    the resulting partial paths are collected per key.
    """
    partial_paths = (
        points.withColumn("point", F.struct("tmg", "lng", "lat"))
        .groupBy(*keys, time_of_day_bucket().alias("slice"))
        .agg(wkt.path_vertices(F.collect_set("point")).alias("vertices"))
        .withColumn("vertices", wkt.drop_consecutive_duplicates(F.col("vertices")))
    )
    all_vertices = F.flatten(
        F.sort_array(F.collect_list(F.struct("slice", "vertices")))["vertices"]
    )
    return (
        partial_paths.groupBy(*keys)
        .agg(all_vertices.alias("vertices"))
        .withColumn("vertices", wkt.drop_consecutive_duplicates(F.col("vertices")))
        .select(*keys, wkt.path_wkt(F.col("vertices")).alias("flightpath"))
    )


def _with_flightpaths(paths: DataFrame, points: DataFrame) -> DataFrame:
    """Add ``flightpath``, building geometries only for the given paths.

    The join key is a struct so that null session IDs match.
    """
    paths = paths.withColumn("track", F.struct(*_TRACK_KEY))
    points = points.withColumn("track", F.struct("dmg", icao24(), "sessionid"))
    matched_points = points.join(paths, "track", "left_semi")
    return paths.join(build_track_geometries(matched_points, ["track"]), "track").drop(
        "track"
    )


def flight_paths(
    flat: DataFrame, registry: DataFrame, day: datetime.date, limit: int = TOP_PATHS
) -> DataFrame:
    """Return the day's top ``limit`` paths by point count, for aircraft with a known operator.

    Ranking uses counts alone, so only the top paths' points are shuffled. A session that crosses
    midnight is clipped to the given day.
    """
    points = get_drawable_points(filter_by_day(flat, day))
    paths = aggregate_paths(points, get_candidate_aircraft(registry, limit))
    top_paths = materialize(paths.orderBy(*path_ranking()).limit(limit))
    return (
        _with_flightpaths(top_paths, points)
        .select(*PATH_COLUMNS)
        .orderBy(*path_ranking())
    )


def daily_flight_paths(
    flat: DataFrame, registry: DataFrame, limit: int = TOP_PATHS
) -> DataFrame:
    """Compute :func:`flight_paths` for all days at once, with the daily rank as ``place``."""
    points = get_drawable_points(flat)
    daily_rank = F.row_number().over(Window.partitionBy("dmg").orderBy(*path_ranking()))
    paths = aggregate_paths(points, get_candidate_aircraft(registry, limit)).withColumn(
        "place", daily_rank
    )
    top_paths = materialize(paths.filter(F.col("place") <= limit))
    with_geometry = _with_flightpaths(top_paths, points)
    return with_geometry.select("dmg", F.col("place").cast("long"), *PATH_COLUMNS)


def build_nested_paths(nested: DataFrame) -> DataFrame:
    """Build the full path of each nested row that has a mappable point, without a shuffle."""

    def to_point(message: Column) -> Column:
        lng = wrap_degrees(message["lng"]).alias("lng")
        return F.struct(message["mg"].alias("mg"), lng, message["lat"].alias("lat"))

    points = F.filter(
        "transponder",
        lambda message: is_mappable_position(message["lat"], message["lng"]),
    )
    paths = (
        nested.withColumn("points", points)
        .filter(F.size("points") > 0)
        .select(
            "hex",
            "window_start",
            F.array_min("points.alt").alias("lowest"),
            F.size("points").cast("long").alias("path_length"),
            wkt.path_vertices(F.transform("points", to_point)).alias("vertices"),
        )
    )
    deduplicated = paths.withColumn(
        "vertices", wkt.drop_consecutive_duplicates(F.col("vertices"))
    )
    return deduplicated.withColumn("flightpath", wkt.path_wkt(F.col("vertices"))).drop(
        "vertices"
    )


def pair_consecutive_points(
    points: DataFrame,
    keys: Sequence[str],
    time_col: str,
    bucket_expr: Column | None = None,
) -> DataFrame:
    """Pair each point's ``vertex`` with the ``previous`` one for its key (null for the first).

    Only distinct points are sorted; each additional duplicate gets its own position as
    ``previous``.
    """
    position = F.struct("lng", "lat")
    distinct_points = Timeline.of(
        points, keys, [time_col, "lng", "lat", "alt"], bucket_expr
    ).merged()
    previous_position = F.when(F.col("copy_no") > 0, position).otherwise(
        F.col("before")
    )
    return (
        distinct_points.annotate(before=previous(position))
        .repeated()
        .rows.select(
            *keys,
            time_col,
            "alt",
            wkt.vertex_text(position).alias("vertex"),
            wkt.vertex_text(previous_position).alias("previous"),
        )
    )


def pair_low_altitude_points(
    flat: DataFrame, ceiling_ft: int = CEILING_FT
) -> DataFrame:
    """Apply :func:`pair_consecutive_points` to points below the ceiling, per day and session ID."""
    points = get_drawable_points(below(flat, ceiling_ft))
    return pair_consecutive_points(
        points, ["sessionid", "dmg"], "tmg", time_of_day_bucket()
    )


def segments(pairs: DataFrame) -> DataFrame:
    """Add a WKT ``line`` from each vertex to the previous one, dropping rows that have none.

    Takes the output of :func:`pair_consecutive_points`.
    """
    line = wkt.segment_wkt(F.col("vertex"), F.col("previous"))
    return pairs.filter(F.isnotnull("previous")).withColumn("line", line)


def low_altitude_segments(
    flat: DataFrame, day: datetime.date, ceiling_ft: int = CEILING_FT
) -> DataFrame:
    """Build the day's segments from each low-altitude point to the previous one in its session.

    Higher points are filtered out before pairing, so a segment can span them.
    """
    return segments(
        pair_low_altitude_points(filter_by_day(flat, day), ceiling_ft)
    ).select("alt", "line")


def session_segments(sessionized: DataFrame, ceiling_ft: int = CEILING_FT) -> DataFrame:
    """Build low-altitude segments from sessionized messages, without splitting at midnight."""
    points = get_drawable_points(below(sessionized, ceiling_ft)).withColumns(
        {"sessionid": session_id("started"), "event_time": F.col("mg")}
    )
    lines = segments(pair_consecutive_points(points, ["sessionid"], "event_time"))
    return lines.select("sessionid", "event_time", "alt", "line")
