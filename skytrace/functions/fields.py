"""Identifiers and flags derived from message and registry fields."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from skytrace.functions.times import format_utc_timestamp

# Squawk codes for hijacking, radio failure and general emergency.
EMERGENCY_SQUAWKS = (7500, 7600, 7700)


def session_id(start_time: Column | str) -> Column:
    """Build a session ID from ``hex`` and the start time, e.g. ``A00001 2024-01-01 10:00:00.000000``."""
    return F.concat("hex", F.lit(" "), format_utc_timestamp(start_time))


def icao24() -> Column:
    """Lowercase ``hex`` to match the registry's ``icao24`` join key."""
    return F.lower("hex").alias("icao24")


def registry_key() -> Column:
    """Trim and lowercase the registry's ``icao24``, returning null if it is blank."""
    return F.nullif(F.lower(F.trim("icao24")), F.lit(""))


def callsign() -> Column:
    """Trim and uppercase ``cs``, returning null if it is blank."""
    return F.nullif(F.upper(F.trim("cs")), F.lit(""))


def is_flag_set(col_name: str) -> Column:
    """Check whether a flag is set. Receivers encode true as 1 or -1; null is treated as false."""
    return F.coalesce(col_name, F.lit(0)) != 0


def is_non_empty(col_name: str) -> Column:
    return F.length(col_name) > 0


def nulls_last(*col_names: str) -> list[Column]:
    """Build struct fields that make ``min`` order by ``col_names`` with nulls last."""
    return [
        field
        for name in col_names
        for field in (F.isnull(name).alias(f"{name}_is_null"), F.col(name))
    ]
