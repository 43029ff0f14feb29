"""Map layers for flight paths, low-altitude traffic and airspace usage."""

import datetime

from pyspark.sql import DataFrame, SparkSession

from skytrace.jobs import maps, replay
from skytrace.operators import airspace, paths, simplify
from skytrace.plans import shared_sql as sql
from skytrace.sources import layouts
from skytrace.sources.dataset import read_table
from skytrace.sources.tables import Table

PATHS_DAY = datetime.date(2020, 12, 2)
SEGMENTS_DAY = datetime.date(2020, 12, 9)


def flight_paths(
    spark: SparkSession,
    data_dir: str,
    day: datetime.date = PATHS_DAY,
    limit: int = paths.TOP_PATHS,
    strict: bool = False,
) -> DataFrame:
    """One day's most densely tracked paths of aircraft with a known operator."""
    flat_df = read_table(spark, data_dir, "transponder")
    registry_df = read_table(spark, data_dir, "aircraft_database")
    return maps.flight_path_layer(flat_df, registry_df, day, limit, strict)


def _ranked_paths_sql(source: str) -> str:
    group_keys = "dmg, sessionid, icao24, operator, manufacturername, model"
    sort_keys = "tmg NULLS FIRST, lng, lat"
    return f"""
        SELECT *, row_number() OVER (PARTITION BY dmg ORDER BY path_length DESC,
            sessionid NULLS FIRST, icao24, operator, manufacturername NULLS FIRST,
            model NULLS FIRST) AS place
        FROM (
            SELECT {group_keys}, min(alt) AS lowest, {sql.path(sort_keys)} AS flightpath,
                count(*) AS path_length
            FROM (
                SELECT *, {sql.VERTEX} AS vertex,
                    lag({sql.VERTEX}) OVER (PARTITION BY {group_keys} ORDER BY {sort_keys}) AS previous
                FROM (SELECT * REPLACE ({sql.WRAPPED_LNG} AS lng) FROM {source}
                    WHERE {sql.IS_DRAWABLE})
                JOIN aircraft_database ON icao24 = lower(hex) AND operator <> '')
            GROUP BY {group_keys})"""


FLIGHT_PATHS_SQL = f"""
    SELECT {", ".join(paths.PATH_COLUMNS)} FROM ({_ranked_paths_sql("transponder")})
    WHERE dmg = '{PATHS_DAY}' AND place <= 100"""


def feed_to_daily_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each day's top paths from raw payloads in a single run."""
    table = Table.scratch(spark, layouts.DAILY_PATHS)
    feed_df = read_table(spark, data_dir, "feed_messages")
    replay.replay_daily_paths(
        feed_df, read_table(spark, data_dir, "aircraft_database"), table
    )
    return table.read()


FEED_TO_DAILY_PATHS_SQL = f"""
    WITH {sql.FEED_CTE}
    SELECT dmg, place, {", ".join(paths.PATH_COLUMNS)} FROM ({_ranked_paths_sql("replayed")})
    WHERE place <= 100"""


def nested_session_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return a map layer with the full path of each nested session."""
    table = Table.scratch(spark, layouts.SESSION_PATHS)
    table.overwrite(
        paths.build_nested_paths(read_table(spark, data_dir, "transponder_v2"))
    )
    return table.read()


NESTED_SESSION_PATHS_SQL = f"""
    WITH {sql.ELEMENTS_CTE}
    SELECT hex, window_start, min(alt) AS lowest, count(*) AS path_length,
        {sql.path("mg NULLS FIRST, lng, lat")} AS flightpath
    FROM (
        SELECT *, {sql.VERTEX} AS vertex, lag({sql.VERTEX})
            OVER (PARTITION BY row_no ORDER BY mg NULLS FIRST, lng, lat) AS previous
        FROM (SELECT * REPLACE ({sql.WRAPPED_LNG} AS lng) FROM elements WHERE {sql.IS_DRAWABLE}))
    GROUP BY row_no, hex, window_start"""


def low_altitude_segments(
    spark: SparkSession,
    data_dir: str,
    day: datetime.date = SEGMENTS_DAY,
    ceiling_ft: int = paths.CEILING_FT,
    strict: bool = False,
) -> DataFrame:
    """Return line segments between consecutive positions below ``ceiling_ft`` on ``day``."""
    flat_df = read_table(spark, data_dir, "transponder")
    return maps.low_altitude_layer(flat_df, day, ceiling_ft, strict)


LOW_POINT_PAIRS_CTE = f"""
    pairs AS (
        SELECT sessionid, dmg, tmg, alt, {sql.VERTEX} AS vertex, lag({sql.VERTEX})
            OVER (PARTITION BY sessionid, dmg ORDER BY tmg NULLS FIRST, lng, lat, alt) AS previous
        FROM (SELECT * REPLACE ({sql.WRAPPED_LNG} AS lng) FROM transponder
            WHERE alt < 6500 AND {sql.IS_DRAWABLE}))"""

LOW_ALTITUDE_SEGMENTS_SQL = f"""
    WITH {LOW_POINT_PAIRS_CTE}
    SELECT alt, {sql.SEGMENT} AS line FROM pairs
    WHERE dmg = '{SEGMENTS_DAY}' AND previous IS NOT NULL"""


def impossible_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stored rows excluded from the map layers because of invalid coordinates."""
    return paths.find_invalid_positions(read_table(spark, data_dir, "transponder"))


IMPOSSIBLE_POSITIONS_SQL = """
    SELECT * FROM transponder
    WHERE lat IS NOT NULL AND lng IS NOT NULL
        AND (isnan(lat) OR abs(lat) > 90 OR NOT isfinite(lng))"""


def simplify_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simplify each session's path to the vertices needed for map rendering."""
    return simplify.simplify_paths(read_table(spark, data_dir, "transponder"))


UNSIMPLIFIED_PATHS_SQL = f"""
    WITH {sql.STORED_CTE}
    SELECT hex, sessionid, list((lng, lat) ORDER BY seq) FROM fixes GROUP BY ALL"""


def low_altitude_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate positions below 6500 feet into grid cells at three zoom levels."""
    return airspace.low_altitude_heatmap(read_table(spark, data_dir, "transponder"))


LOW_ALTITUDE_HEATMAP_SQL = f"""
    SELECT n AS cells_per_degree, floor(lat * n)::BIGINT AS cell_lat,
        floor(lng * n)::BIGINT AS cell_lng, count(*) AS fixes,
        count(DISTINCT upper(hex)) AS aircraft, min(alt) AS lowest, avg(alt) AS mean_alt
    FROM (SELECT *, unnest([1, 10, 100])::BIGINT AS n FROM transponder
        WHERE {sql.IS_FIX} AND alt < 6500)
    GROUP BY ALL"""


def discover_airfields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer airfields as connected components of grid cells containing on-ground positions."""
    return airspace.discover_airfields(read_table(spark, data_dir, "transponder"))


DISCOVER_AIRFIELDS_SQL = f"""
    WITH RECURSIVE ground AS (
        SELECT *, [floor(lat * 100)::BIGINT, floor(lng * 100)::BIGINT] AS cell
        FROM transponder WHERE {sql.IS_FIX} AND gnd <> 0),
    cells AS (SELECT DISTINCT cell FROM ground),
    reach(cell, other) AS (
        SELECT cell, cell FROM cells
        UNION
        SELECT reach.cell, cells.cell FROM reach JOIN cells
            ON abs(other[1] - cells.cell[1]) <= 1 AND abs(other[2] - cells.cell[2]) <= 1)
    SELECT root[1] AS cell_lat, root[2] AS cell_lng, count(DISTINCT cell) AS cells,
        count(*) AS fixes, count(DISTINCT upper(hex)) AS aircraft, avg(lat) AS lat, avg(lng) AS lng
    FROM ground JOIN (SELECT cell, min(other) AS root FROM reach GROUP BY cell) USING (cell)
    GROUP BY root"""


def airspace_cell_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score airspace grid cells with PageRank, weighted by cell-to-cell transition counts."""
    return airspace.rank_cells(
        airspace.count_cell_transitions(read_table(spark, data_dir, "transponder"))
    )


AIRSPACE_CELL_RANK_SQL = f"""
    WITH RECURSIVE {sql.STORED_CTE},
    moves AS (
        SELECT a, b, count(*) / sum(count(*)) OVER (PARTITION BY a) AS share
        FROM (
            SELECT [floor(lat0 * 10), floor(lng0 * 10)] AS a,
                [floor(lat * 10), floor(lng * 10)] AS b
            FROM fixes WHERE seq > 1)
        WHERE a <> b GROUP BY a, b),
    cells AS (
        SELECT cell, count(*) OVER () AS n, cell NOT IN (SELECT a FROM moves) AS is_sink
        FROM (SELECT a AS cell FROM moves UNION SELECT b FROM moves)),
    ranks(step, cell, score) AS (
        SELECT 0, cell, 1 / n FROM cells
        UNION ALL
        SELECT step + 1, cell, 0.15 / n
            + 0.85 * (coalesce(inflow, 0) + sum(if(is_sink, score, 0)) OVER () / n)
        FROM ranks JOIN cells USING (cell) LEFT JOIN (
            SELECT b AS cell, sum(score * share) AS inflow FROM ranks JOIN moves ON a = ranks.cell
            GROUP BY b) USING (cell)
        WHERE step < 20)
    SELECT cell[1]::BIGINT AS cell_lat, cell[2]::BIGINT AS cell_lng, score
    FROM ranks WHERE step = 20"""
