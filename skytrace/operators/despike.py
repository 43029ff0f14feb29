"""Detect position outliers that an aircraft could not have reached from its last valid fix.

Each fix's result depends on the previous result, which no window function can express. Sessions
are split into chunks of bounded size, and all chunks are validated in parallel from an estimated
*anchor*, the last valid fix before the chunk. Chunks whose anchor differs from the previous chunk's
actual last valid fix are reprocessed until all anchors match. An estimate is only wrong when a
spike falls on a chunk boundary, and most sessions fit in one chunk, so one pass is usually enough.

If every fix in a chunk is reachable from the previous one, all are kept without a sequential scan.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skytrace.functions.geo import distance_km
from skytrace.functions.times import integer_divide, seconds_between
from skytrace.operators.rows import with_columns_no_pushdown
from skytrace.operators.stored import (
    FIX_ORDER,
    SESSION_KEY,
    build_fix_timeline,
    session_rows,
)
from skytrace.operators.timeline import previous, running_sum
from skytrace.operators.tracks import max_plausible_distance_km, step_km, step_s
from skytrace.scratch import materialize, replace_materialized

FIXES_PER_CHUNK = 200_000

_CHUNK_KEY = [*SESSION_KEY, "chunk"]
_FIXES_PER_BLOCK = 256


def _is_reachable(last_good: Column, fix: Column) -> Column:
    km = distance_km(last_good["lat"], last_good["lng"], fix["lat"], fix["lng"])
    return km <= max_plausible_distance_km(
        seconds_between(last_good["event_time"], fix["event_time"])
    )


def _scan_fixes(anchor: Column, fixes: Column) -> Column:
    """Scan a chunk's fixes in order, returning the ``last_good`` fix and a ``kept`` flag per fix.

    Appending to an array copies it, so the flags are accumulated in small blocks.
    """

    def make_state(last_good: Column, kept: Column) -> Column:
        return F.struct(last_good.alias("last_good"), kept.alias("kept"))

    def validate_fix(acc: Column, index: Column) -> Column:
        last_good = acc["last_good"]
        fix = fixes[index]["fix"]
        keep_state = make_state(fix, F.array_append(acc["kept"], True))
        drop_state = make_state(last_good, F.array_append(acc["kept"], False))
        return F.when(_is_reachable(last_good, fix), keep_state).otherwise(drop_state)

    def validate_block(acc: Column, start: Column) -> Column:
        return F.aggregate(
            F.sequence(start, F.least(start + _FIXES_PER_BLOCK, F.size(fixes)) - 1),
            make_state(acc["last_good"], F.array().cast("array<boolean>")),
            validate_fix,
            lambda result: make_state(
                result["last_good"], F.array_append(acc["kept"], result["kept"])
            ),
        )

    return F.aggregate(
        F.sequence(F.lit(0), F.size(fixes) - 1, F.lit(_FIXES_PER_BLOCK)),
        make_state(anchor, F.array().cast("array<array<boolean>>")),
        validate_block,
        lambda result: make_state(result["last_good"], F.flatten(result["kept"])),
    )


def _despike_chunks(chunks: DataFrame) -> DataFrame:
    """Compute ``kept`` for each chunk's ``fixes``, and ``last_good`` to anchor the next chunk."""
    all_kept = F.struct(
        F.element_at("fixes", -1)["fix"].alias("last_good"),
        F.array_repeat(F.lit(True), F.size("fixes")).alias("kept"),
    )
    scan_result = F.when(
        F.col("has_jump"), _scan_fixes(F.col("anchor"), F.col("fixes"))
    ).otherwise(all_kept)
    return with_columns_no_pushdown(chunks, walk=scan_result).select(
        *_CHUNK_KEY, "anchor", "fixes", "walk.*"
    )


def _find_anchor_mismatches(judged: DataFrame) -> DataFrame:
    true_anchor = F.lag("last_good").over(
        Window.partitionBy(*SESSION_KEY).orderBy("chunk")
    )
    anchors = judged.select(*_CHUNK_KEY, "anchor", true_anchor.alias("true_anchor"))
    return materialize(anchors.filter("anchor != true_anchor").drop("anchor"))


def _resolve_anchors(judged: DataFrame) -> DataFrame:
    """Reprocess chunks until all anchors match, skipping sessions without a mismatch."""
    judged = materialize(judged)
    mismatches = _find_anchor_mismatches(judged)
    resolved = judged.join(mismatches, [*SESSION_KEY], "left_anti")
    pending = judged.join(mismatches, [*SESSION_KEY], "left_semi")
    while not mismatches.isEmpty():
        corrections = {"anchor": F.col("true_anchor"), "has_jump": F.lit(True)}
        reprocessed = _despike_chunks(
            pending.join(mismatches, _CHUNK_KEY).withColumns(corrections)
        )
        unchanged = pending.join(mismatches, _CHUNK_KEY, "left_anti")
        pending = replace_materialized(pending, unchanged.unionByName(reprocessed))
        mismatches = _find_anchor_mismatches(pending)
    return resolved.unionByName(pending)


def despike(flat: DataFrame, chunk_fixes: int = FIXES_PER_CHUNK) -> DataFrame:
    """Return every fix with its per-session sequence number ``seq`` and a ``kept`` flag."""
    fix = F.struct(*FIX_ORDER)

    def build_chunks(fixes: DataFrame) -> DataFrame:
        """Group fixes into chunks, each anchored on the preceding fix, or its first if none exists."""
        entries = fixes.withColumns(
            {
                "chunk": integer_divide(F.col("number") - 1, chunk_fixes),
                "entry": F.struct("last_seq", "copies", fix.alias("fix")),
                "is_jump": F.isnotnull("before")
                & (step_km() > max_plausible_distance_km(step_s())),
            }
        )
        return entries.groupBy(*_CHUNK_KEY).agg(
            F.min(F.coalesce("before", "entry.fix")).alias("anchor"),
            F.sort_array(F.collect_list("entry")).alias("fixes"),
            F.bool_or("is_jump").alias("has_jump"),
        )

    def explode_chunks(chunks: DataFrame) -> DataFrame:
        flagged_fixes = chunks.select(
            *SESSION_KEY, F.inline(F.arrays_zip("fixes", "kept"))
        )
        return flagged_fixes.select(*SESSION_KEY, "fixes.*", "kept")

    numbered = build_fix_timeline(session_rows(flat)).annotate(
        number=running_sum(F.lit(1)),
        last_seq=running_sum(F.col("copies")),
        before=previous(fix),
    )
    validated = (
        numbered.transform(build_chunks)
        .transform(_despike_chunks)
        .transform_long(_resolve_anchors, over=chunk_fixes)
    )
    # Duplicates of a fix are zero distance apart, so they share its ``kept`` flag.
    fixes = validated.transform(explode_chunks).repeated().rows
    seq = (F.col("last_seq") - F.col("copy_no")).alias("seq")
    return fixes.select(
        *SESSION_KEY, seq, "fix.event_time", "fix.lat", "fix.lng", "kept"
    )
