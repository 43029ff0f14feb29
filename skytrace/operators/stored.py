"""Filtering and normalization of a stored flat table for downstream analyses.

Stored session IDs include placeholders shared by many aircraft, so a session is always identified
by the composite key of address and session ID.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skytrace.functions.geo import is_valid_position
from skytrace.functions.times import is_valid_time, to_timestamp_unchecked
from skytrace.operators.timeline import Timeline

SESSION_KEY = ("hex", "sessionid")
FIX_ORDER = ("event_time", "lng", "lat")


def get_timestamped_rows(flat: DataFrame) -> DataFrame:
    """Keep rows with an address and a valid time, uppercase ``hex`` and add ``event_time``."""
    valid_rows = flat.filter(F.isnotnull("hex") & is_valid_time("dmg", "tmg"))
    return valid_rows.withColumns(
        {"hex": F.upper("hex"), "event_time": to_timestamp_unchecked("dmg", "tmg")}
    )


def session_rows(flat: DataFrame) -> DataFrame:
    """Return the rows from :func:`get_timestamped_rows` that have a session ID."""
    return get_timestamped_rows(flat.filter(F.isnotnull("sessionid")))


def select_session_keys(flat: DataFrame) -> DataFrame:
    """Select each row's non-null session key without reading or validating the time columns."""
    return flat.select(F.upper("hex").alias("hex"), "sessionid").dropna()


def build_fix_timeline(
    df: DataFrame, *agg_exprs: Column, keys: Sequence[str] = SESSION_KEY
) -> Timeline:
    """Build a timeline of distinct valid fixes per key, with ``copies`` and ``agg_exprs``."""
    return Timeline.of(df.filter(is_valid_position()), keys, FIX_ORDER).merged(
        *agg_exprs
    )


def build_event_timeline(
    df: DataFrame, *agg_exprs: Column, census: DataFrame | None = None
) -> Timeline:
    """Build a timeline of distinct event times per session, with ``copies`` and ``agg_exprs``."""
    return Timeline.of(df, SESSION_KEY, ["event_time"], census=census).merged(
        *agg_exprs
    )


def compute_session_spans(flat: DataFrame) -> DataFrame:
    """Return the ``started`` and ``ended`` timestamps of each session."""
    return (
        session_rows(flat)
        .groupBy(*SESSION_KEY)
        .agg(F.min("event_time").alias("started"), F.max("event_time").alias("ended"))
    )
