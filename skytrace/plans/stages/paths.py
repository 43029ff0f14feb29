"""Pipeline stages that build flight paths and low-altitude segments from stored messages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skytrace.functions import fields, geo, times, wkt
from skytrace.operators import paths
from skytrace.operators.rows import join_lookup
from skytrace.operators.timeline import Timeline, running_sum
from skytrace.plans import shared_sql as sql
from skytrace.plans.maps import LOW_POINT_PAIRS_CTE, PATHS_DAY
from skytrace.sources.dataset import read_table

_POINTS_CTE = f"""
    points AS (
        SELECT *, {sql.VERTEX} AS vertex
        FROM (SELECT * REPLACE ({sql.WRAPPED_LNG} AS lng) FROM transponder
            WHERE {sql.IS_DRAWABLE})),
    paths AS (
        SELECT dmg, icao24, sessionid, operator, manufacturername, model, min(alt) AS lowest,
            count(*) AS path_length
        FROM points JOIN aircraft_database ON icao24 = lower(hex) AND operator <> ''
        GROUP BY ALL)"""


def _points(spark: SparkSession, data_dir: str) -> DataFrame:
    return paths.get_drawable_points(read_table(spark, data_dir, "transponder"))


def filter_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return messages from the day used for the flight path map."""
    return paths.filter_by_day(read_table(spark, data_dir, "transponder"), PATHS_DAY)


FILTER_DAY_SQL = f"SELECT * FROM transponder WHERE dmg = '{PATHS_DAY}'"


def filter_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return messages with non-null latitude and longitude."""
    return read_table(spark, data_dir, "transponder").filter(geo.has_position())


FILTER_POSITIONS_SQL = (
    "SELECT * FROM transponder WHERE lat IS NOT NULL AND lng IS NOT NULL"
)


def filter_altitude(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return messages below the low-altitude threshold."""
    return paths.below(read_table(spark, data_dir, "transponder"))


FILTER_ALTITUDE_SQL = "SELECT * FROM transponder WHERE alt < 6500"


def lower_hex(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct stored ICAO address with its lowercase registry join key."""
    return (
        read_table(spark, data_dir, "transponder")
        .select("hex", fields.icao24())
        .distinct()
    )


LOWER_HEX_SQL = "SELECT DISTINCT hex, lower(hex) AS icao24 FROM transponder"


def combine_datetime(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stored date and time with the combined timestamp (null if invalid)."""
    event_ts = times.to_timestamp_or_null("dmg", "tmg").alias("event_time")
    return read_table(spark, data_dir, "transponder").select("dmg", "tmg", event_ts)


COMBINE_DATETIME_SQL = f"""
    SELECT dmg, tmg, {sql.to_timestamp("dmg", "tmg")} AS event_time FROM transponder"""


def project_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the columns required by the maps from the drawable points."""
    columns = fields.icao24(), "sessionid", "dmg", "tmg", "alt", "lng", "lat"
    return _points(spark, data_dir).select(*columns)


PROJECT_COLUMNS_SQL = f"""
    WITH {_POINTS_CTE} SELECT lower(hex) AS icao24, sessionid, dmg, tmg, alt, lng, lat FROM points"""


def geo_point(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each drawable position as a well-known text (WKT) point."""
    point = wkt.point_wkt(wkt.vertex_text(F.struct("lng", "lat")))
    return _points(spark, data_dir).select(
        "sessionid", "dmg", "tmg", point.alias("point")
    )


GEO_POINT_SQL = f"""
    WITH {_POINTS_CTE} SELECT sessionid, dmg, tmg, 'POINT(' || vertex || ')' AS point FROM points"""


def string_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each registry row's operator name length, which is used to filter paths."""
    length = F.length("operator").cast("long").alias("operator_length")
    return read_table(spark, data_dir, "aircraft_database").select(
        "icao24", "operator", length
    )


STRING_LENGTH_SQL = """
    SELECT icao24, operator, length(operator) AS operator_length FROM aircraft_database"""


def filter_operator(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return distinct metadata and registry row counts for aircraft with a known operator."""
    return paths.get_aircraft_with_operator(
        read_table(spark, data_dir, "aircraft_database")
    )


FILTER_OPERATOR_SQL = """
    SELECT icao24, operator, manufacturername, model, count(*) AS listings
    FROM aircraft_database WHERE length(operator) > 0 GROUP BY ALL"""


def join_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each point to every matching operator, manufacturer and model in the registry."""
    return join_lookup(
        project_columns(spark, data_dir), filter_operator(spark, data_dir), "icao24"
    )


JOIN_REGISTRY_SQL = (
    f"FROM ({PROJECT_COLUMNS_SQL}) JOIN ({FILTER_OPERATOR_SQL}) USING (icao24)"
)


def min_altitude(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the minimum altitude of the points in each session and day."""
    return paths.aggregate_tracks(_points(spark, data_dir)).drop("points")


MIN_ALTITUDE_SQL = f"""
    WITH {_POINTS_CTE}
    SELECT dmg, lower(hex) AS icao24, sessionid, min(alt) AS lowest FROM points GROUP BY ALL"""


def path_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count points per session and day, before any fan-out from the registry join."""
    return paths.aggregate_tracks(_points(spark, data_dir)).drop("lowest")


PATH_LENGTH_SQL = f"""
    WITH {_POINTS_CTE}
    SELECT dmg, lower(hex) AS icao24, sessionid, count(*) AS points FROM points GROUP BY ALL"""


def group_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute candidate path metrics by day, session and aircraft metadata, without geometry."""
    return paths.aggregate_paths(
        _points(spark, data_dir), filter_operator(spark, data_dir)
    )


GROUP_FLIGHTS_SQL = f"WITH {_POINTS_CTE} SELECT * FROM paths"


def sort_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort candidate paths by descending point count."""
    return group_flights(spark, data_dir).orderBy(*paths.path_ranking(), "dmg")


SORT_PATHS_SQL = f"""{GROUP_FLIGHTS_SQL}
    ORDER BY path_length DESC, sessionid NULLS FIRST, icao24, operator,
        manufacturername NULLS FIRST, model NULLS FIRST, dmg NULLS FIRST"""


def top_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 100 candidate paths by point count across all days."""
    return sort_paths(spark, data_dir).limit(paths.TOP_PATHS)


TOP_PATHS_SQL = f"{SORT_PATHS_SQL} LIMIT 100"


def ordered_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number points in path order within each session and day, including duplicates."""
    partition_cols = ("dmg", "icao24", "sessionid")
    order_cols = ("tmg", "lng", "lat")
    points_df = project_columns(spark, data_dir)
    deduped = Timeline.of(
        points_df, partition_cols, order_cols, paths.time_of_day_bucket()
    ).merged()
    numbered_df = deduped.annotate(last=running_sum(F.col("copies"))).repeated().rows
    return numbered_df.select(
        *partition_cols, *order_cols, (F.col("last") - F.col("copy_no")).alias("seq")
    )


ORDERED_POINTS_SQL = f"""
    SELECT dmg, icao24, sessionid, tmg, lng, lat, row_number()
        OVER (PARTITION BY dmg, icao24, sessionid ORDER BY tmg NULLS FIRST, lng, lat) AS seq
    FROM ({PROJECT_COLUMNS_SQL})"""


def geo_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the WKT path for each session and day, including aircraft not in the registry."""
    return paths.build_track_geometries(
        project_columns(spark, data_dir), ["dmg", "icao24", "sessionid"]
    )


GEO_PATH_SQL = f"""
    SELECT dmg, icao24, sessionid, {sql.path("seq")} AS flightpath
    FROM (
        SELECT *, {sql.VERTEX} AS vertex,
            lag({sql.VERTEX}) OVER (PARTITION BY dmg, icao24, sessionid ORDER BY seq) AS previous
        FROM ({ORDERED_POINTS_SQL}))
    GROUP BY ALL"""


def previous_point(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair each low-altitude point with the previous one in the same session and day."""
    return paths.pair_low_altitude_points(read_table(spark, data_dir, "transponder"))


PREVIOUS_POINT_SQL = f"WITH {LOW_POINT_PAIRS_CTE} SELECT * FROM pairs"


def geo_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a WKT segment for each pair of consecutive low-altitude points."""
    return paths.segments(previous_point(spark, data_dir))


GEO_SEGMENT_SQL = f"""
    WITH {LOW_POINT_PAIRS_CTE} SELECT *, {sql.SEGMENT} AS line FROM pairs WHERE previous IS NOT NULL"""


def filter_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return low-altitude points with a predecessor (all but the first per session and day)."""
    return geo_segment(spark, data_dir).drop("line")


FILTER_SEGMENTS_SQL = f"{PREVIOUS_POINT_SQL} WHERE previous IS NOT NULL"
