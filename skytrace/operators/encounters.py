"""Detect close approaches, encounter groups and callsign conflicts between aircraft."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skytrace.functions.fields import callsign, is_flag_set
from skytrace.functions.geo import (
    EARTH_RADIUS_KM,
    distance_km,
    is_valid_position,
    unit_vector,
)
from skytrace.functions.times import epoch_seconds, seconds_between
from skytrace.operators.components import connected_components
from skytrace.operators.rows import shuffle_partitions
from skytrace.operators.stored import SESSION_KEY, session_rows
from skytrace.scratch import materialize

# Grid cell width per axis, in multiples of the separation threshold. Wider cells replicate fewer
# fixes across cell boundaries, but produce more false-positive candidate pairs.
CELL_WIDTHS = {"x": 8, "y": 8, "z": 8, "t": 4, "h": 8}
MAX_FIXES_PER_CHUNK = 256
_MAX_ALTITUDE_FT = 10**9
# Slightly above the separation threshold, so no cell is missed due to floating-point error.
_SEARCH_RADIUS_FACTOR = 1.001


@dataclass(frozen=True)
class Separation:
    """Two fixes are close if at most ``seconds``, under ``km`` and under ``feet`` apart."""

    seconds: float = 10
    km: float = 2
    feet: int = 1000

    def coordinates(self) -> dict[str, Column]:
        """Return a fix's earth-centred position, time and altitude, normalised by the thresholds."""
        x, y, z = (axis * (EARTH_RADIUS_KM / self.km) for axis in unit_vector())
        time = epoch_seconds("event_time") / self.seconds
        altitude = (
            F.greatest(
                F.least("alt", F.lit(_MAX_ALTITUDE_FT)), F.lit(-_MAX_ALTITUDE_FT)
            )
            / self.feet
        )
        return {"x": x, "y": y, "z": z, "t": time, "h": altitude}


def _explode_to_cells(fixes: DataFrame, radius: float) -> DataFrame:
    """Replicate each fix to every ``cell`` within ``radius``. Hash collisions only add candidates."""
    for axis, width in CELL_WIDTHS.items():
        low, high = (
            F.floor((F.col(axis) + offset) / width) for offset in (-radius, radius)
        )
        fixes = fixes.withColumn(
            axis, F.explode(F.sequence(low, high)) if radius else low
        )
    return fixes.withColumn("cell", F.xxhash64(*CELL_WIDTHS))


def _chunk_fixes(fixes: DataFrame, side: str) -> DataFrame:
    """Deduplicate and sort fixes per session and cell, in chunks of up to ``MAX_FIXES_PER_CHUNK``."""
    grouped = fixes.groupBy("cell", *SESSION_KEY).agg(
        F.sort_array(F.collect_set("fix")).alias("fixes")
    )
    starts = F.sequence(F.lit(1), F.size("fixes"), F.lit(MAX_FIXES_PER_CHUNK))
    chunks = F.explode(
        F.transform(starts, lambda start: F.slice("fixes", start, MAX_FIXES_PER_CHUNK))
    )
    column_names = "cell", f"hex_{side}", f"sessionid_{side}", f"fixes_{side}"
    return grouped.select("cell", *SESSION_KEY, chunks).toDF(*column_names)


def _starts_within(later_col: str, earlier_col: str, seconds: float) -> Column:
    first = F.element_at(later_col, 1)
    last = F.element_at(earlier_col, -1)
    return seconds_between(last["event_time"], first["event_time"]) <= seconds


def close_approaches(
    flat: DataFrame, separation: Separation = Separation()
) -> DataFrame:
    """Find session pairs from different aircraft with airborne fixes within ``separation``.

    Uses a grid join over space, time and altitude: one side assigns each fix to its own cell, and
    the other replicates it to all cells within the search radius. Distinct fixes are grouped into
    bounded chunks per session and cell, so the join only pairs different aircraft that were near
    each other, and an aircraft with many fixes in a cell is never compared with itself. Chunk pairs
    are repartitioned before their fixes are compared, to spread a skewed cell across all tasks.
    """
    airborne = session_rows(flat).filter(
        is_valid_position() & F.isnotnull("alt") & ~is_flag_set("gnd")
    )
    fixes = airborne.withColumns(
        {"fix": F.struct("event_time", "lat", "lng", "alt"), **separation.coordinates()}
    )
    base_chunks = _chunk_fixes(_explode_to_cells(fixes, 0), "a")
    replicated_chunks = _chunk_fixes(
        _explode_to_cells(fixes, _SEARCH_RADIUS_FACTOR), "b"
    )
    chunk_pair_key = "hex_a", "hex_b", F.get("fixes_a", 0), F.get("fixes_b", 0)
    pairs = (
        base_chunks.join(replicated_chunks, "cell")
        .filter("hex_a < hex_b")
        .filter(_starts_within("fixes_a", "fixes_b", separation.seconds))
        .filter(_starts_within("fixes_b", "fixes_a", separation.seconds))
        .repartition(shuffle_partitions(flat.sparkSession), *chunk_pair_key)
        .withColumn("a", F.explode("fixes_a"))
        .withColumn("b", F.explode("fixes_b"))
        .filter(
            F.abs(seconds_between("a.event_time", "b.event_time")) <= separation.seconds
        )
        .filter(
            F.try_subtract("a.alt", "b.alt").between(
                1 - separation.feet, separation.feet - 1
            )
        )
        .withColumn("km", distance_km("a.lat", "a.lng", "b.lat", "b.lng"))
        .filter(F.col("km") < separation.km)
    )
    return pairs.groupBy("hex_a", "sessionid_a", "hex_b", "sessionid_b").agg(
        F.min(F.least("a.event_time", "b.event_time")).alias("started"),
        F.max(F.greatest("a.event_time", "b.event_time")).alias("ended"),
        F.min("km").alias("closest_km"),
    )


def encounter_groups(approaches: DataFrame) -> DataFrame:
    """Label each session in :func:`close_approaches` with its group (connected component)."""
    a, b = (
        F.struct(*(F.col(f"{n}_{side}").alias(n) for n in SESSION_KEY)) for side in "ab"
    )
    members = materialize(
        connected_components(approaches.select(a.alias("a"), b.alias("b")))
    )
    groups = members.groupBy("component").agg(
        F.min("node")["hex"].alias("group_hex"),
        F.min("node")["sessionid"].alias("group_sessionid"),
        F.count("*").alias("sessions"),
        F.count_distinct("node.hex").alias("aircraft"),
    )
    return (
        members.select("node.*", "component")
        .join(groups, "component")
        .drop("component")
    )


def find_callsign_conflicts(flat: DataFrame) -> DataFrame:
    """Find session pairs from different aircraft that used the same callsign at the same time.

    Uses a bucketed range join: two intervals overlap when one starts during the other. Each
    interval is exploded into the time buckets it covers, with a power-of-two width matching its
    length, and each start time is looked up at every width in use. This limits candidate pairs to
    intervals that are close in time, even for a common callsign.
    """
    intervals = (
        session_rows(flat)
        .filter(callsign().isNotNull())
        .groupBy(callsign().alias("callsign"), *SESSION_KEY)
        .agg(
            F.unix_micros(F.min("event_time")).alias("start"),
            F.unix_micros(F.max("event_time")).alias("end"),
        )
    )
    intervals = materialize(
        intervals.withColumn("bits", F.expr("length(bin(end - start)) - 1"))
    )
    shared_callsigns = (
        intervals.groupBy("callsign")
        .agg(
            F.collect_set("bits").alias("widths"),
            (F.min("hex") < F.max("hex")).alias("shared"),
        )
        .filter("shared")
    )
    candidates = intervals.join(shared_callsigns.drop("shared"), "callsign")
    join_keys = ["callsign", "bits", "bucket"]
    interval = F.struct(*SESSION_KEY, "start", "end")
    covered_buckets = F.expr(
        "explode(sequence(shiftright(start, bits), shiftright(end, bits)))"
    )
    interval_buckets = candidates.withColumn("bucket", covered_buckets).select(
        *join_keys, interval.alias("earlier")
    )
    start_buckets = (
        candidates.withColumn("bits", F.explode("widths"))
        .withColumn("bucket", F.expr("shiftright(start, bits)"))
        .select(*join_keys, interval.alias("later"))
    )
    overlaps = interval_buckets.join(start_buckets, join_keys).filter(
        """later.hex != earlier.hex AND later.start <= earlier.end
        AND (earlier.start, earlier.hex) < (later.start, later.hex)"""
    )
    a = F.least("earlier", "later")
    b = F.greatest("earlier", "later")
    return overlaps.select(
        "callsign",
        *(
            side[n].alias(f"{n}_{suffix}")
            for side, suffix in ((a, "a"), (b, "b"))
            for n in SESSION_KEY
        ),
        F.timestamp_micros("later.start").alias("overlap_start"),
        F.timestamp_micros(F.least("earlier.end", "later.end")).alias("overlap_end"),
    )
