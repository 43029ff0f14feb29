"""Maintain the aircraft registry and use it to enrich traffic data.

The registry has no unique key. Every lookup here is deduplicated on its join key, so joins never
fan out traffic rows. The registry grows with the fleet, so it is broadcast only when its measured
size allows.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skytrace import schemas
from skytrace.functions.fields import icao24, is_non_empty, nulls_last, registry_key
from skytrace.functions.geo import is_valid_position
from skytrace.functions.times import (
    HOUR_S,
    to_timestamp_or_null,
    seconds_between,
    utc_day,
)
from skytrace.operators.rows import join_lookup, mode_by_key
from skytrace.operators.stored import compute_session_spans

POSITION_LABELS = ("registration", "operator", "manufacturername", "model", "typecode")
TYPE_ATTRIBUTES = ("aircraftdescription", "enginetype", "wtc")


def lookup(registry: DataFrame, column: str) -> DataFrame:
    """Return the maximum non-empty value of ``column`` for each ``icao24``."""
    return (
        registry.filter(is_non_empty(column))
        .groupBy("icao24")
        .agg(F.max(column).alias(column))
    )


def _normalize_keys(exports: DataFrame) -> DataFrame:
    return exports.withColumn("icao24", registry_key()).filter(F.isnotnull("icao24"))


def upsert_exports(registry: DataFrame, exports: DataFrame) -> DataFrame:
    """Upsert parsed ``exports`` into the registry, tagging each row with its ``outcome``.

    The latest exported record for a key replaces all its existing rows (``updated``) or is
    ``inserted``. All other rows are ``kept`` unchanged.
    """
    values = F.struct(
        "file_name", *(n for n in schemas.REGISTRY.names if n != "icao24")
    )
    latest_record = F.max_by(
        values, F.struct("exported_on", "file_name", "record_no")
    ).alias("newest")
    updates = (
        _normalize_keys(exports)
        .groupBy("icao24")
        .agg(latest_record)
        .select("icao24", "newest.*")
    )
    existing_keys = registry.groupBy(registry_key().alias("icao24")).agg(
        F.lit("updated").alias("outcome")
    )
    upserted = updates.join(existing_keys, "icao24", "left").fillna(
        "inserted", "outcome"
    )
    update_keys = updates.select(F.col("icao24").alias("key"))
    unchanged = registry.join(update_keys, registry_key() == F.col("key"), "left_anti")
    return unchanged.withColumn("outcome", F.lit("kept")).unionByName(
        upserted, allowMissingColumns=True
    )


def build_operator_history(exports: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each aircraft's operator; ``valid_to`` is exclusive."""
    operator = F.nullif(
        F.max_by("operator", F.struct("file_name", "record_no")), F.lit("")
    )
    snapshots = (
        _normalize_keys(exports)
        .groupBy("icao24", F.col("exported_on").alias("valid_from"))
        .agg(operator.alias("operator"))
    )
    history_window = Window.partitionBy("icao24").orderBy("valid_from")
    state = F.struct("operator")
    changes = snapshots.withColumn(
        "changed", ~state.eqNullSafe(F.lag(state).over(history_window))
    )
    return changes.filter("changed").select(
        "icao24",
        "valid_from",
        F.lead("valid_from").over(history_window).alias("valid_to"),
        "operator",
    )


def enrich_positions(flat: DataFrame, registry: DataFrame) -> DataFrame:
    """Enrich valid positions with their aircraft's latest registration, one row per position."""
    latest_record = F.max(F.struct("registered", *POSITION_LABELS)).alias("newest")
    labels = (
        registry.groupBy("icao24")
        .agg(latest_record)
        .select("icao24", "newest.*")
        .drop("registered")
    )
    positions = flat.filter(is_valid_position()).select(
        icao24(),
        "sessionid",
        to_timestamp_or_null("dmg", "tmg").alias("event_time"),
        "alt",
        "lat",
        "lng",
    )
    return join_lookup(positions, labels, "icao24", "left")


def operator_utilisation(flat: DataFrame, registry: DataFrame) -> DataFrame:
    """Roll up sessions, aircraft and observed hours by operator and day, by operator, and overall."""
    aircraft_days = (
        compute_session_spans(flat)
        .groupBy("hex", utc_day("started").alias("start_day"))
        .agg(
            F.count("*").alias("sessions"),
            F.sum(seconds_between("started", "ended")).alias("s"),
        )
    )
    with_operator = aircraft_days.select("*", icao24()).join(
        lookup(registry, "operator"), "icao24", "left"
    )
    grain = (
        F.when(F.grouping("operator") == 1, "total")
        .when(F.grouping("start_day") == 1, "operator")
        .otherwise("day")
    )
    totals = with_operator.rollup("operator", "start_day").agg(
        grain.alias("grain"),
        F.sum("sessions").alias("sessions"),
        F.count_distinct("hex").alias("aircraft"),
        (F.sum("s") / HOUR_S).alias("hours_heard"),
    )
    return totals.select(
        "grain", "operator", "start_day", "sessions", "aircraft", "hours_heard"
    )


def compute_fleet_mix(
    flat: DataFrame, registry: DataFrame, aircraft_types: DataFrame
) -> DataFrame:
    """Count aircraft and messages per day, airframe, engine type and wake category.

    If a type designator has conflicting rows, the most frequent attribute combination is used.
    """
    types_by_code = aircraft_types.withColumnRenamed("designator", "typecode")
    type_attributes = mode_by_key(
        types_by_code, ["typecode"], F.struct(*nulls_last(*TYPE_ATTRIBUTES)), "traits"
    )
    fleet = (
        lookup(registry, "typecode")
        .join(type_attributes, "typecode")
        .select("icao24", "traits.*")
    )
    message_counts = flat.dropna(subset=["hex", "dmg"]).groupBy("dmg", icao24()).count()
    return (
        message_counts.join(fleet, "icao24", "left")
        .groupBy("dmg", *TYPE_ATTRIBUTES)
        .agg(F.count("*").alias("aircraft"), F.sum("count").alias("messages"))
    )


def compute_match_coverage(flat: DataFrame, registry: DataFrame) -> DataFrame:
    """Report whether the flight path join matches, duplicates or drops each observed aircraft."""
    message_counts = (
        flat.filter(F.isnotnull("hex"))
        .groupBy(icao24())
        .agg(F.count("*").alias("messages"))
    )
    registry_counts = registry.groupBy("icao24").agg(
        F.count("*").alias("registry_rows"),
        F.count_if(is_non_empty("operator")).alias("operator_rows"),
    )
    normalized_keys = registry.groupBy(F.lower(F.trim("icao24")).alias("icao24")).agg(
        F.lit(True).alias("matches_tidied")
    )
    status = (
        F.when(F.col("operator_rows") > 1, "multiplied")
        .when(F.col("operator_rows") == 1, "matched")
        .when(F.col("registry_rows") > 0, "no_operator")
        .when(F.col("matches_tidied"), "key_form")
        .otherwise("unlisted")
    )
    joined = (
        message_counts.join(registry_counts, "icao24", "left")
        .join(normalized_keys, "icao24", "left")
        .fillna(0)
    )
    return joined.withColumn("status", status).drop("matches_tidied")
