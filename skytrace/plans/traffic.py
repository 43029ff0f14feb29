"""Air traffic analytics: volume, aircraft encounters and route similarity."""

from pyspark.sql import DataFrame, SparkSession

from skytrace.operators import encounters, routes, traffic
from skytrace.plans import shared_sql as sql
from skytrace.sources import layouts
from skytrace.sources.dataset import read_table
from skytrace.sources.tables import Table


def hourly_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count messages, aircraft, sessions and first-seen aircraft per hour."""
    return traffic.hourly_traffic(read_table(spark, data_dir, "transponder"))


HOURLY_TRAFFIC_SQL = f"""
    WITH {sql.STORED_CTE}
    SELECT date_trunc('hour', event_time) AS hour_start, count(*) AS messages,
        count(*) FILTER (lat IS NOT NULL AND lng IS NOT NULL) AS positions,
        count(DISTINCT hex) AS aircraft,
        count(DISTINCT (hex, sessionid)) FILTER (sessionid IS NOT NULL) AS sessions,
        count(DISTINCT hex) FILTER (event_time = first_heard) AS new_aircraft
    FROM (SELECT *, min(event_time) OVER (PARTITION BY hex) AS first_heard FROM timed)
    GROUP BY ALL"""


def peak_concurrent_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the peak number of concurrent sessions per hour."""
    return traffic.compute_peak_concurrency(read_table(spark, data_dir, "transponder"))


PEAK_CONCURRENT_SESSIONS_SQL = f"""
    WITH {sql.STORED_CTE}
    SELECT date_trunc('hour', started) AS hour_start, count(*) AS starts, max(n) AS peak,
        first(started ORDER BY n DESC, started) AS peak_at
    FROM (
        SELECT started, (SELECT count(*) FROM spans o
            WHERE o.started <= s.started AND s.started < o.ended + INTERVAL 60 SECOND) AS n
        FROM spans s)
    GROUP BY ALL"""


def approx_distinct_aircraft(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily, trailing-week and all-time distinct aircraft from stored daily sketches."""
    table = Table.scratch(spark, layouts.AIRCRAFT_SKETCHES)
    table.replace_days(
        traffic.build_daily_sketches(read_table(spark, data_dir, "transponder"))
    )
    return traffic.estimate_distinct_aircraft(table.read())


AIRCRAFT_DAYS_SQL = """
    SELECT DISTINCT dmg, upper(hex) FROM transponder WHERE dmg IS NOT NULL AND hex IS NOT NULL"""


def close_approaches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of airborne aircraft that were close in time, position and altitude."""
    return encounters.close_approaches(read_table(spark, data_dir, "transponder"))


_APPROACHES = f"""{sql.STORED_CTE},
    airborne AS (SELECT * FROM fixes WHERE alt IS NOT NULL AND coalesce(gnd, 0) = 0),
    approaches AS (
        SELECT a.hex AS hex_a, a.sessionid AS sessionid_a,
            b.hex AS hex_b, b.sessionid AS sessionid_b,
            min(least(a.event_time, b.event_time)) AS started,
            max(greatest(a.event_time, b.event_time)) AS ended,
            min({sql.km("a.lat", "a.lng", "b.lat", "b.lng")}) AS closest_km
        FROM airborne a JOIN airborne b ON b.event_time
            BETWEEN a.event_time - INTERVAL 10 SECOND AND a.event_time + INTERVAL 10 SECOND
        WHERE a.hex < b.hex AND abs(a.alt::HUGEINT - b.alt) < 1000
            AND {sql.km("a.lat", "a.lng", "b.lat", "b.lng")} < 2
        GROUP BY ALL)"""

CLOSE_APPROACHES_SQL = f"WITH {_APPROACHES} SELECT * FROM approaches"


def encounter_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group sessions linked by close approaches into connected components.

    Examples include formation flights and arrival queues.
    """
    return encounters.encounter_groups(close_approaches(spark, data_dir))


ENCOUNTER_GROUPS_SQL = f"""
    WITH RECURSIVE {_APPROACHES},
    pairs AS (SELECT [hex_a, sessionid_a] AS a, [hex_b, sessionid_b] AS b FROM approaches),
    links AS (SELECT a, b FROM pairs UNION SELECT b, a FROM pairs),
    reach(node, other) AS (
        SELECT a, a FROM links UNION SELECT node, b FROM reach JOIN links ON a = other)
    SELECT node[1] AS hex, node[2] AS sessionid, min(other)[1] AS group_hex,
        min(other)[2] AS group_sessionid, count(*) AS sessions, count(DISTINCT other[1]) AS aircraft
    FROM reach GROUP BY node"""


def callsign_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of aircraft that used the same callsign at the same time."""
    return encounters.find_callsign_conflicts(
        read_table(spark, data_dir, "transponder")
    )


CALLSIGN_CONFLICTS_SQL = f"""
    WITH {sql.STORED_CTE},
    uses AS (
        SELECT upper(trim(cs, ' ')) AS callsign, hex, sessionid, min(event_time) AS t0,
            max(event_time) AS t1
        FROM session_rows WHERE trim(cs, ' ') <> '' GROUP BY ALL)
    SELECT callsign, a.hex AS hex_a, a.sessionid AS sessionid_a, b.hex AS hex_b,
        b.sessionid AS sessionid_b, greatest(a.t0, b.t0) AS overlap_start,
        least(a.t1, b.t1) AS overlap_end
    FROM uses a JOIN uses b USING (callsign) WHERE a.hex < b.hex AND overlap_start <= overlap_end"""


def approx_similar_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each session to another aircraft's session with a nearly identical route."""
    return routes.find_similar_routes(read_table(spark, data_dir, "transponder"))


ROUTE_CELLS_SQL = f"""
    WITH {sql.STORED_CTE}
    SELECT (hex, sessionid), list(DISTINCT (floor(lat * 10), floor(lng * 10))) AS cells
    FROM fixes GROUP BY hex, sessionid HAVING len(cells) >= 5"""
