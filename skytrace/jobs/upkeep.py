"""Maintenance jobs for a live table: compacting each day's small loads and archiving old days.

Both jobs operate on a snapshot of the loads taken at startup, so streams can keep appending. Both
are safe to rerun after an interruption. Run only one job at a time per table.
"""

import datetime
import uuid
from collections import Counter
from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skytrace import schemas
from skytrace.jobs.reports import report
from skytrace.operators import history
from skytrace.operators.quality import summarize_aircraft_days
from skytrace.sources.archives import AVRO_FORMAT, read_archives
from skytrace.sources.tables import Table, format_day_partition
from skytrace.streaming.runner import STREAM_LOAD


def recluster(table: Table, day: datetime.date | None = None) -> list[str]:
    """Compact each day partition that has new appends into a single clustered load, in place.

    A partition qualifies if it has a streaming load or multiple loads. If ``day`` is given, only
    that partition is considered. Returns the days that were rewritten.
    """
    table.recover()
    loads = table.loads([day.isoformat()] if day else table.days())
    streamed_days = {load.day for load in loads if load.load_id.startswith(STREAM_LOAD)}
    load_counts = Counter(load.day for load in loads)
    days = {
        partition for partition, count in load_counts.items() if count > 1
    } | streamed_days
    if loads_to_compact := [load for load in loads if load.day in days]:
        table.replace_loads(
            loads_to_compact, table.scan_loads(loads_to_compact), "merged"
        )
    return sorted(days)


def clustering_summary(table: Table, rewritten_days: Collection[str]) -> DataFrame:
    """Summarize a flat table's rows and sessions by day and aircraft, flagging rewritten days."""
    summary = summarize_aircraft_days(table.read()).select(
        "dmg", "hex", "row_count", "sessions"
    )
    return summary.withColumn(
        "rewritten", format_day_partition("dmg").isin(list(rewritten_days))
    )


def archive_pattern(archive_dir: str) -> str:
    """Return the glob pattern a backfill uses to find the archives in ``archive_dir``."""
    return f"{archive_dir}/*/*.avro"


def archive_days(table: Table, archive_dir: str, cutoff: datetime.date) -> list[str]:
    """Move a flat table's day partitions before ``cutoff`` to all-string Avro archives.

    A partition is skipped entirely if it has a row that a backfill could not restore, and all such
    rows are reported. The rest are removed from the table only after their archives have been read
    back, converted as in a backfill, and verified by checksum. Returns the archived days.
    """
    table.recover()
    old_loads = table.loads(day for day in table.days() if _is_before(day, cutoff))
    invalid_df = (
        table.scan_loads(old_loads)
        .filter(~history.is_round_trip_safe())
        .select(*schemas.FLAT.names)
    )
    invalid_df = report(
        invalid_df, "rows that keep their day from being archived", table.reports
    ).rows
    skipped_days = {
        day
        for (day,) in invalid_df.select(format_day_partition("dmg"))
        .distinct()
        .collect()
    }
    if not (
        loads_to_archive := [load for load in old_loads if load.day not in skipped_days]
    ):
        return []

    run_id = uuid.uuid4().hex
    staging_dir = f"{archive_dir}/_staged/{run_id}"
    df = table.scan_loads(loads_to_archive)
    records = (
        history.to_text_records(df)
        .withColumn("day", F.col("dmg"))
        .hint("rebalance", "day")
    )
    records.write.partitionBy("day").format(AVRO_FORMAT).save(staging_dir)

    expected = _day_checksums(df)
    restored_df = history.convert_records(
        read_archives(table.spark, staging_dir, schemas.TEXT_ARCHIVE)
    )
    if _day_checksums(restored_df) != expected:
        raise OSError(
            f"the archives in {staging_dir} do not match the table, which is unchanged"
        )
    table.retire(
        loads_to_archive,
        [
            (f"{staging_dir}/day={day}", f"{archive_dir}/{day}-{run_id}")
            for day in expected
        ],
    )
    return sorted(expected)


def _is_before(day: str, cutoff: datetime.date) -> bool:
    """Return whether a day partition precedes ``cutoff``.

    Years outside 0000 to 9999 have a sign prefix, and the null partition's name is not a date.
    """
    return day.startswith("-") or day[0].isdigit() and day < cutoff.isoformat()


def _day_checksums(flat_df: DataFrame) -> dict[str, tuple]:
    """Return an order-independent checksum per day: the row count and the sum of row hashes."""
    row_hash = F.xxhash64(F.to_json(F.struct(*schemas.FLAT.names))).cast("decimal(20)")
    checksums = flat_df.groupBy(format_day_partition("dmg")).agg(
        F.struct(F.count("*"), F.sum(row_hash))
    )
    return dict(checksums.collect())
