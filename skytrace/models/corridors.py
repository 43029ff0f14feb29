"""Learn arrival, departure and transit corridors from aircraft trajectories.

A *leg* is the segment between consecutive waypoints of a session. Each leg belongs to a *lane*: a
grid cell, a compass sector and a kind (climbing, descending or level). Lanes form a graph, with an
edge where several aircraft flew directly from one lane into the next. Only each lane's dominant
incoming and outgoing edges are kept, so corridors that cross or share an airfield are not merged.
A corridor is a connected component of this graph.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skytrace.functions import wkt
from skytrace.functions.geo import (
    EARTH_RADIUS_KM,
    bearing,
    unit_vector,
    vector_position,
)
from skytrace.functions.times import MINUTE_S
from skytrace.models.features import compute_waypoints
from skytrace.operators.components import connected_components
from skytrace.operators.manoeuvres import LEVEL_BAND_FT
from skytrace.operators.stored import SESSION_KEY
from skytrace.operators.tracks import max_plausible_distance_km, step_km, step_s
from skytrace.scratch import materialize

CELLS_PER_DEGREE = 8
SECTORS = 12
MIN_AIRCRAFT = 3
# Keep an edge only if its traffic exceeds this fraction of the busiest edge at each endpoint.
MAIN_EDGE_SHARE = 0.5
STATION_SPACING_KM = 5
LEG_KM = 0.5
LEG_S = 150

_AXES = ("x", "y", "z")


def extract_flight_legs(flat_df: DataFrame) -> DataFrame:
    """Return plausible airborne legs between waypoints, with ``lane`` and ``lane_before``."""
    session_window = Window.partitionBy(*SESSION_KEY).orderBy("event_time", "cell")
    airborne = compute_waypoints(flat_df, CELLS_PER_DEGREE).filter(
        F.isnotnull("alt") & ~F.col("grounded")
    )
    segments = airborne.withColumn(
        "before",
        F.lag(F.struct("event_time", "lat", "lng", "alt")).over(session_window),
    ).filter(
        (step_s() <= LEG_S)
        & step_km().between(LEG_KM, max_plausible_distance_km(step_s()))
    )

    climb_rate = (F.col("alt") - F.col("before.alt")) / step_s() * MINUTE_S
    kind = (
        F.when(climb_rate > LEVEL_BAND_FT, "departure")
        .when(climb_rate < -LEVEL_BAND_FT, "arrival")
        .otherwise("transit")
    )
    sector = F.floor(F.col("heading") * SECTORS / 360 + 0.5) % SECTORS
    lane = F.struct(kind.alias("kind"), "cell", sector.alias("sector"))
    end_xyz = unit_vector()
    start_xyz = unit_vector("before.lat", "before.lng")
    legs = segments.withColumn(
        "heading", bearing("before.lat", "before.lng", "lat", "lng")
    ).select(
        *SESSION_KEY,
        "event_time",
        "cell",
        "weight",
        "alt",
        "heading",
        lane.alias("lane"),
        *(
            ((end + start) / 2).alias(axis)
            for axis, end, start in zip(_AXES, end_xyz, start_xyz)
        ),
        *(
            (end - start).alias(f"d{axis}")
            for axis, end, start in zip(_AXES, end_xyz, start_xyz)
        ),
    )
    return legs.withColumn("lane_before", F.lag("lane").over(session_window))


def _find_main_edges(legs: DataFrame) -> DataFrame:
    """Return the dominant edges between lanes, among transitions that turn at most one sector."""
    sector_delta = (
        F.pmod(F.col("lane.sector") - F.col("lane_before.sector") + 1, SECTORS) - 1
    )
    transitions = legs.filter(
        "lane != lane_before AND lane.kind = lane_before.kind"
    ).filter(sector_delta <= 1)
    edges = transitions.groupBy(
        F.col("lane_before").alias("a"), F.col("lane").alias("b")
    ).agg(F.count_distinct("hex").alias("aircraft"))
    shared_edges = edges.filter("aircraft > 1")
    max_outgoing = shared_edges.groupBy("a").agg(
        F.max("aircraft").alias("busiest_exit")
    )
    max_incoming = shared_edges.groupBy("b").agg(
        F.max("aircraft").alias("busiest_entry")
    )
    edge_stats = shared_edges.join(max_outgoing, "a").join(max_incoming, "b")
    return edge_stats.filter(
        F.col("aircraft")
        > MAIN_EDGE_SHARE * F.greatest("busiest_exit", "busiest_entry")
    )


def _weighted_mean(name: str) -> Column:
    return F.sum(F.col(name) * F.col("weight")) / F.sum("weight")


def _build_centre_lines(legs: DataFrame, corridors: DataFrame) -> DataFrame:
    """Build WKT centre lines by averaging leg positions at stations along the mean direction."""
    projection = F.expr(
        "(x * ux + y * uy + z * uz) / (sqrt(ux * ux + uy * uy + uz * uz) + 1e-12)"
    )
    station_index = F.floor(projection * (EARTH_RADIUS_KM / STATION_SPACING_KM))
    lat, lng = vector_position(*map(_weighted_mean, _AXES))
    stations = (
        legs.join(corridors.select("component", "ux", "uy", "uz"), "component")
        .withColumn(
            "station", F.explode(F.sequence(station_index - 1, station_index + 1))
        )
        .groupBy("component", "station")
        .agg(lng.alias("lng"), lat.alias("lat"))
    )
    vertices = wkt.path_vertices(F.collect_list(F.struct("station", "lng", "lat")))
    line = wkt.path_wkt(wkt.drop_consecutive_duplicates(vertices))
    return stations.groupBy("component").agg(line.alias("centre_line"))


def _mean_heading() -> Column:
    east, north = (
        F.sum(trig_fn(F.radians("heading")) * F.col("weight"))
        for trig_fn in (F.sin, F.cos)
    )
    return (F.degrees(F.atan2(east, north)) + 360) % 360


def _summarize_corridors(legs: DataFrame) -> DataFrame:
    """Aggregate legs per ``component``, with an ID from its minimum lane and a direction sum."""
    min_lane = F.min("lane")
    id_parts = (
        min_lane["kind"],
        min_lane["cell"]["cell_lat"],
        min_lane["cell"]["cell_lng"],
        min_lane["sector"],
    )
    return legs.groupBy("component").agg(
        F.concat_ws(":", *id_parts).alias("corridor_id"),
        min_lane["kind"].alias("kind"),
        _mean_heading().alias("heading"),
        _weighted_mean("alt").alias("mean_alt"),
        F.count_distinct(*SESSION_KEY).alias("sessions"),
        F.count_distinct("hex").alias("aircraft"),
        *(F.sum(f"d{axis}").alias(f"u{axis}") for axis in _AXES),
    )


def learn_corridors(flat_df: DataFrame, min_aircraft: int = MIN_AIRCRAFT) -> DataFrame:
    """Return one row per corridor and session, for corridors used by at least ``min_aircraft``.

    ``centre_line`` runs in the direction of flight, and ``minutes`` is the session's time in the
    corridor. A single flight can belong to a departure, a transit and an arrival corridor.
    """
    legs = materialize(extract_flight_legs(flat_df))
    lane_components = connected_components(_find_main_edges(legs)).withColumnRenamed(
        "node", "lane"
    )
    legs = materialize(legs.drop("lane_before").join(lane_components, "lane"))
    corridors = materialize(
        _summarize_corridors(legs).filter(F.col("aircraft") >= min_aircraft)
    )
    members = legs.groupBy("component", *SESSION_KEY).agg(
        F.sum("weight").alias("minutes")
    )
    with_geometry = corridors.join(_build_centre_lines(legs, corridors), "component")
    return with_geometry.join(members, "component").drop("component", "ux", "uy", "uz")
