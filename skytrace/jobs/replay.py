"""Batch ingestion of a retained feed or capture. Unlike the stream, it keeps late messages."""

from pyspark.sql import DataFrame

from skytrace.operators import messages, nesting, sessions
from skytrace.operators.paths import TOP_PATHS, daily_flight_paths
from skytrace.scratch import materialize
from skytrace.sources.tables import Table


def _sessionize(parsed_messages: DataFrame, gap_s: float) -> DataFrame:
    """Sessionize messages, materializing them first so each payload is parsed only once."""
    return sessions.sessionize(materialize(parsed_messages), gap_s)


def sessionize_payloads(
    payloads: DataFrame, gap_s: float = sessions.GAP_S, allow_signed: bool = False
) -> DataFrame:
    """Parse payloads and return the valid messages with their session start times."""
    return _sessionize(
        messages.parse_messages(payloads.select("payload"), allow_signed), gap_s
    )


def replay_flat(
    payloads: DataFrame,
    table: Table,
    gap_s: float = sessions.GAP_S,
    allow_signed: bool = False,
) -> None:
    """Append one row per message, with its session ID, to a flat table."""
    table.append(sessions.to_flat(sessionize_payloads(payloads, gap_s, allow_signed)))


def replay_nested(
    payloads: DataFrame,
    table: Table,
    gap_s: float = sessions.GAP_S,
    allow_signed: bool = False,
) -> None:
    """Append one row per session to a nested table."""
    sessionized = sessionize_payloads(payloads, gap_s, allow_signed)
    table.append(nesting.to_nested(sessionized, count=payloads.count()))


def recover_signed(
    payloads: DataFrame, table: Table, gap_s: float = sessions.GAP_S
) -> DataFrame:
    """Replay into a flat table with negative values allowed; return a per-session recovery summary."""
    sessionized = _sessionize(
        messages.recover_signed(payloads.select("payload")), gap_s
    )
    table.append(sessions.to_flat(sessionized))
    return sessions.summarize_recovery(sessionized)


def quarantine_rejected_payloads(
    feed: DataFrame, table: Table, allow_signed: bool = False
) -> None:
    """Append each rejected payload to ``table``, unmodified and with its rejection reason."""
    table.append(messages.get_rejected_payloads(feed, allow_signed))


def replay_daily_paths(
    payloads: DataFrame, registry: DataFrame, table: Table, limit: int = TOP_PATHS
) -> None:
    """Build the top flight paths for each day in the payloads and overwrite those days in ``table``."""
    flat = sessions.to_flat(sessionize_payloads(payloads))
    positions = flat.dropna(subset=["lat", "lng"]).select(
        "sessionid", "hex", "dmg", "tmg", "alt", "lat", "lng"
    )
    paths = daily_flight_paths(materialize(positions), registry, limit)
    table.replace_days(paths)
