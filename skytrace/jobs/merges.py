"""Idempotent merges into existing tables."""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skytrace import schemas
from skytrace.functions.fields import session_id
from skytrace.functions.times import (
    DAY_S,
    to_timestamp_or_null,
    is_valid_time,
    shift_time,
    utc_day,
)
from skytrace.jobs.loads import validate_csv
from skytrace.jobs.reports import report
from skytrace.operators import history
from skytrace.operators.chains import build_session_buckets, join_buckets
from skytrace.operators.csv_records import REGISTRY_CSV
from skytrace.operators.nesting import to_nested
from skytrace.operators.registry import upsert_exports
from skytrace.operators.rows import find_missing_keys
from skytrace.operators.sessions import GAP_S, to_flat_messages
from skytrace.operators.stored import SESSION_KEY, session_rows, compute_session_spans
from skytrace.scratch import materialize
from skytrace.sources.tables import (
    LOAD_ID,
    LoadPartition,
    Table,
    format_day_partition,
    collect_epoch_days,
)
from skytrace.tasks import repartition_by_row_count


def merge_messages(
    messages: DataFrame, table: Table, gap_s: float = GAP_S
) -> DataFrame:
    """Insert missing messages into a flat table, extending and merging the affected sessions.

    Only the day partitions around those sessions are read, and only load partitions containing a
    changed session ID are rewritten. Returns one row per affected session.
    """
    incoming_rows = materialize(to_flat_messages(messages))
    days = collect_epoch_days(incoming_rows, "dmg")
    missing_rows = find_missing_keys(
        incoming_rows, table.scan_days(days), schemas.FLAT_MESSAGE.names
    )
    new_rows = materialize(
        missing_rows.withColumn("mg", to_timestamp_or_null("dmg", "tmg"))
    )
    existing_rows, buckets = _find_affected_sessions(new_rows, table, days, gap_s)

    def with_new_session_id(df: DataFrame) -> DataFrame:
        session_ids = buckets.select("hex", "bucket", "new_id")
        return join_buckets(df, session_ids, ["hex"], "mg", gap_s)

    id_changed = ~F.col("sessionid").eqNullSafe(F.col("new_id"))
    partition_cols = table.layout.partitions
    change_counts = materialize(
        with_new_session_id(existing_rows)
        .filter(F.isnotnull("new_id") & id_changed)
        .groupBy("new_id", *partition_cols)
        .count()
    )
    # Update IDs before appending, so a retry after a failure in between still finds the missing rows.
    affected_partitions = change_counts.select(
        format_day_partition(table.layout.day), LOAD_ID
    ).distinct()
    if loads := [LoadPartition(*row) for row in affected_partitions.collect()]:
        df = with_new_session_id(
            table.scan_loads(loads).withColumn("mg", to_timestamp_or_null("dmg", "tmg"))
        )
        updated_rows = df.withColumn("sessionid", F.coalesce("new_id", "sessionid"))
        table.replace_loads(loads, updated_rows, "relabelled")
    table.append(with_new_session_id(new_rows).withColumnRenamed("new_id", "sessionid"))
    return _merge_summary(buckets, change_counts)


def _find_affected_sessions(
    new_rows: DataFrame, table: Table, days: set[int], gap_s: float
) -> tuple[DataFrame, DataFrame]:
    """Return existing rows from nearby days and the time buckets of sessions containing a new row.

    The scanned date range expands until no such session is within ``gap_s`` of an unscanned day.
    """
    margin_days = math.ceil(gap_s / DAY_S)
    while True:
        days = {
            day + offset
            for day in days
            for offset in range(-margin_days, margin_days + 1)
        }
        existing_rows = table.scan_days(days).withColumn(
            "mg", to_timestamp_or_null("dmg", "tmg")
        )
        events = (
            existing_rows.select("hex", "mg", F.lit(False).alias("is_added"))
            .dropna()
            .union(new_rows.select("hex", "mg", F.lit(True)))
        )
        added_count = F.count_if("is_added").alias("added")
        session_buckets = build_session_buckets(
            events, ["hex"], "mg", gap_s, added_count
        )
        is_affected = F.max("added").over(Window.partitionBy("hex", "started")) > 0
        flagged_buckets = session_buckets.withColumns(
            {"touched": is_affected, "new_id": session_id("started")}
        )
        affected_buckets = materialize(flagged_buckets.filter("touched"))
        date_bounds = utc_day(shift_time("first", -gap_s)), utc_day(
            shift_time("last", gap_s)
        )
        if collect_epoch_days(affected_buckets, *date_bounds) <= days:
            return existing_rows, affected_buckets
        margin_days *= 2


def _merge_summary(buckets: DataFrame, change_counts: DataFrame) -> DataFrame:
    sessions = buckets.groupBy("new_id", "hex").agg(
        (F.sum("events") - F.sum("added")).alias("stored_rows"),
        F.sum("added").alias("added_rows"),
        F.max("last").alias("ended"),
    )
    relabelled_counts = change_counts.groupBy("new_id").agg(
        F.sum("count").alias("relabelled_rows")
    )
    return (
        sessions.join(relabelled_counts, "new_id", "left")
        .fillna(0)
        .withColumnRenamed("new_id", "sessionid")
        .select(
            "sessionid", "hex", "stored_rows", "relabelled_rows", "added_rows", "ended"
        )
    )


def merge_history(records: DataFrame, table: Table, quarantine: Table) -> DataFrame:
    """Backfill the archived rows missing from a flat table and return the inserted rows.

    Records are validated individually, and those that fail conversion are written to ``quarantine``.
    """
    quarantine.append(
        history.find_invalid_records(records).exceptAll(quarantine.read())
    )
    archived_rows = materialize(history.sound_records(records))
    existing_rows = table.scan_days(collect_epoch_days(archived_rows, "dmg"))
    new_rows = materialize(
        find_missing_keys(archived_rows, existing_rows, schemas.FLAT.names)
    )
    table.append(new_rows)
    return new_rows


def migrate_to_nested(
    flat: DataFrame, table: Table, load_id: str | None = None
) -> DataFrame:
    """Append flat sessions missing from a nested table; return rows with a null key or invalid time."""
    is_valid = (
        F.isnotnull("sessionid") & F.isnotnull("hex") & is_valid_time("dmg", "tmg")
    )
    invalid_rows = flat.filter(~F.coalesce(is_valid, F.lit(False)))
    error_report = report(invalid_rows, "flat rows that fit no session", table.reports)
    existing_sessions = (
        table.read().select("hex", F.col("window_start").alias("started")).distinct()
    )
    missing_sessions = compute_session_spans(flat).join(
        existing_sessions, ["hex", "started"], "left_anti"
    )
    row_count = flat.count()
    # Sessions are unique, so an inner join is safe. A semi join would be pushed below the
    # repartition and run in fewer tasks.
    messages = repartition_by_row_count(
        session_rows(flat), row_count, *SESSION_KEY
    ).join(missing_sessions, list(SESSION_KEY))
    timestamped = messages.withColumns(
        {"mg": F.col("event_time"), "ml": to_timestamp_or_null("dml", "tml")}
    )
    table.append(to_nested(timestamped, session="sessionid", count=row_count), load_id)
    return error_report.rows


def upsert_registry(records: DataFrame, table: Table) -> DataFrame:
    """Upsert CSV exports into the registry table and return its rows with an ``outcome`` column."""
    exports, _ = validate_csv(records, REGISTRY_CSV, table)
    registry = materialize(upsert_exports(table.read(), exports))
    table.overwrite(registry)
    return registry
