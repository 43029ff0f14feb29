"""Streaming writers that buffer messages until those adjacent in event time have arrived.

Keeping whole messages in Spark's state store would put an entire session in one state value and
all of an aircraft's data in one task, and a parked transponder never ends its session. Pending
messages are instead buffered in Parquet alongside the checkpoint, and each micro-batch runs the
batch operators, which distribute a high-volume aircraft across the cluster.

Progress follows the broker's clock: deliveries are expected to lag the latest one by at most
``disorder_s``, and an on-time message was sent within ``TOLERANCE_S`` of its publish time, so no
more messages are expected at or before the event-time watermark (``horizon``). A *late arrival*,
which lags further, is still written, but without the adjacent messages that were already emitted.
Each one is recorded in the ``stragglers`` table under the output table's reports directory.
"""

import itertools
import json
import math
import uuid
from collections.abc import Callable, Collection, Iterable, Sequence
from dataclasses import asdict, dataclass, field, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from skytrace.functions.times import (
    DAY_S,
    MICROS_PER_SECOND,
    floor_time,
    seconds_between,
    shift_time,
    utc_day,
)
from skytrace.jobs.reports import logger
from skytrace.operators.chains import (
    session_end_time,
    sessionize_buckets,
    aggregate_time_buckets,
)
from skytrace.operators.messages import TOLERANCE_S
from skytrace.operators.rows import write_with_metrics
from skytrace.schemas import BOOLEAN, INT, LONG, STRING, TIMESTAMP, build_schema
from skytrace.sources import files, layouts
from skytrace.sources.tables import Table
from skytrace.streaming.runner import (
    MicroBatch,
    EndOfInput,
    StreamJob,
    StreamOptions,
    start_query,
)

Transform = Callable[[DataFrame], DataFrame]
CountedTransform = Callable[[DataFrame, int | None], DataFrame]
Correction = Callable[[Table, str, Collection[int], float], float]

# Maps each aircraft's time buckets to their buffer slot (``shelf``) and their session.
_INDEX = build_schema(
    hex=STRING,
    shelf=INT,
    bucket=TIMESTAMP,
    first=TIMESTAMP,
    last=TIMESTAMP,
    events=LONG,
    straggled=BOOLEAN,
    started=TIMESTAMP,
    closed=BOOLEAN,
)
_PLACE = ["hex", "shelf", "bucket"]


def get_late_arrivals_table(table: Table) -> Table:
    """Open the table where jobs writing to ``table`` record late arrivals."""
    return Table.open(table.spark, f"{table.reports}/stragglers", layouts.LATE_ARRIVALS)


@dataclass(frozen=True)
class _Slots:
    """Numbered Parquet directories that a job reuses once it no longer needs their rows.

    State is double-buffered between batches: a batch reads one slot and writes the other, so a
    retry sees unchanged input. A job overwrites only the slots it has ``written`` since it
    started; existing data in any other slot is moved to the checkpoint's ``_retired`` directory.
    """

    spark: SparkSession
    folder: str
    schema: StructType
    written: set[int] = field(default_factory=set)

    def read(self, slots: Iterable[int]) -> DataFrame:
        reader = self.spark.read.schema(build_schema(self.schema, slot=INT))
        paths = [f"{self.folder}/slot={slot}" for slot in slots]
        return reader.option("basePath", self.folder).parquet(*paths)

    def write(self, df: DataFrame, slot: int, **metrics: Column) -> dict:
        """Write ``df`` to ``slot`` and return the ``metrics`` computed over it."""
        path = f"{self.folder}/slot={slot}"
        if slot not in self.written and files.exists(self.spark, path):
            checkpoint, _, name = self.folder.rpartition("/")
            files.move(
                self.spark, path, f"{checkpoint}/_retired/{name}-{uuid.uuid4().hex}"
            )
        self.written.add(slot)

        def write_parquet(observed_df: DataFrame) -> None:
            observed_df.select(*self.schema.names).write.parquet(path, mode="overwrite")

        return write_with_metrics(
            write_parquet, df, rows_written=F.count("*"), **metrics
        )

    def left_before(self, batch: MicroBatch) -> DataFrame:
        slot = (batch.number - 1) % 2
        if batch.number == 0:
            files.make_dirs(self.spark, f"{self.folder}/slot={slot}")
        return self.read([slot]).drop("slot")

    def leave_after(self, batch: MicroBatch, df: DataFrame, **metrics: Column) -> dict:
        return self.write(df, batch.number % 2, **metrics)

    def left_after(self, batch: MicroBatch) -> DataFrame:
        return self.read([batch.number % 2]).drop("slot")


@dataclass(frozen=True)
class _Progress:
    """State passed between micro-batches. Publish times are microseconds since the epoch.

    Deliveries published before the ``awaited_from`` watermark are late arrivals. ``split_days`` are
    the event days of written late arrivals whose sessions have not been corrected yet.
    """

    newest: int | None = None
    awaited_from: int | None = None
    input_ended: bool = False
    shelves: Sequence[int] = ()
    split_days: Sequence[int] = ()
    longest_session_s: float = 0

    @property
    def horizon(self) -> Column:
        return shift_time(_micros_to_timestamp(self.awaited_from), -TOLERANCE_S)

    def has_passed(self, event_time: Column) -> Column:
        return F.lit(self.input_ended) | F.coalesce(
            event_time <= self.horizon, F.lit(False)
        )

    def awaiting(self, offset_s: float) -> "_Progress":
        """Advance the watermark to the latest publish time plus ``offset_s``; never move it back."""
        if self.newest is None:
            return self
        watermark = self.newest + round(offset_s * MICROS_PER_SECOND)
        return replace(self, awaited_from=_max_micros(self.awaited_from, watermark))


def _micros_to_timestamp(micros: int | None) -> Column:
    return F.timestamp_micros(F.lit(micros).cast("long"))


def _max_micros(*micros: int | None) -> int | None:
    return max(
        (timestamp for timestamp in micros if timestamp is not None), default=None
    )


def _start(
    messages: DataFrame,
    process_batch: Callable[[MicroBatch, _Progress], _Progress],
    options: StreamOptions,
    reach_s: float,
) -> StreamJob:
    """Run ``process_batch`` on each batch. Output depends on messages up to ``reach_s`` later."""
    spark = messages.sparkSession
    end_of_input = EndOfInput(spark, f"{options.checkpoint}/end-of-input")

    def get_progress_path(batch_id: int) -> str:
        return f"{options.checkpoint}/progress/{batch_id % 2}.json"

    def write_batch(batch: MicroBatch) -> None:
        state = (
            json.loads(files.read_text(spark, get_progress_path(batch.number - 1)))
            if batch.number
            else {}
        )
        progress = process_batch(batch, _Progress(**state))
        if progress.input_ended:
            progress = progress.awaiting(2 * TOLERANCE_S + reach_s)
        files.write_text(
            spark, get_progress_path(batch.number), json.dumps(asdict(progress))
        )

    # A far-future timestamp must not advance the global watermark. Retries see the same "now".
    is_plausible = F.col("publish_time") < shift_time(F.current_timestamp(), DAY_S)
    timestamped_df = messages.withColumn(
        "clock", F.when(is_plausible, F.unix_micros("publish_time"))
    )
    stream_df = timestamped_df.unionByName(
        end_of_input.notices(), allowMissingColumns=True
    )
    return StreamJob(start_query(stream_df, write_batch, options), end_of_input)


def _stage_batch(
    batch: MicroBatch,
    before: _Progress,
    slots: _Slots,
    slot: int,
    table: Table,
    options: StreamOptions,
) -> tuple[DataFrame, _Progress]:
    """Stage a batch so it is read only once, record its late arrivals and advance the watermark."""
    is_late_arrival = F.col("publish_time") < _micros_to_timestamp(before.awaited_from)
    metrics = slots.write(
        batch.rows.withColumn("straggled", F.coalesce(is_late_arrival, F.lit(False))),
        slot,
        newest=F.max("clock"),
        notices=F.count("end_of_input"),
        stragglers=F.count_if("straggled"),
    )
    # Drop end-of-input markers, which have no aircraft address.
    staged_df = slots.read([slot]).filter(F.isnotnull("hex"))
    if metrics.get("stragglers"):
        late_arrivals_table = get_late_arrivals_table(table)
        late_arrivals_table.append(staged_df.filter("straggled"), batch.load_id)
        logger.warning(
            "stragglers: %d, listed in %s",
            metrics["stragglers"],
            late_arrivals_table.path,
        )
    max_publish_time = _max_micros(before.newest, metrics.get("newest"))
    progress = replace(
        before, newest=max_publish_time, input_ended=bool(metrics.get("notices"))
    )
    return staged_df, progress.awaiting(-options.disorder_s)


def write_closed_sessions(
    messages: DataFrame,
    transform: CountedTransform,
    table: Table,
    options: StreamOptions,
    gap_s: float,
    merge_sessions: Correction | None = None,
) -> StreamJob:
    """Append each session of on-time ``messages`` to ``table`` once, after it closes.

    ``transform`` converts complete sessions, whose messages have a ``started`` column, to output
    rows. It also receives the message count from the index, if available, to avoid recounting.
    Each batch writes its messages to a free buffer slot, where they stay until their sessions close.
    Only a small index of time buckets is rewritten, regardless of session length. ``merge_sessions``
    merges written sessions that were split by late arrivals; see ``jobs.corrections``.
    """
    spark = messages.sparkSession
    index_slots = _Slots(spark, f"{options.checkpoint}/index", _INDEX)
    buffer_schema = build_schema(
        messages.schema, bucket=TIMESTAMP, bucket_s=LONG, straggled=BOOLEAN
    )
    buffer_slots = _Slots(spark, f"{options.checkpoint}/shelves", buffer_schema)
    is_closed = F.col("closed")
    bucket_s = F.unix_seconds("bucket")

    def process_batch(batch: MicroBatch, before: _Progress) -> _Progress:
        free_slot = next(
            slot for slot in itertools.count() if slot not in before.shelves
        )
        staged_df, progress = _stage_batch(
            batch, before, buffer_slots, free_slot, table, options
        )
        metrics = index_slots.leave_after(
            batch,
            _update_session_index(
                index_slots.left_before(batch).filter(~is_closed),
                staged_df,
                progress,
                gap_s,
            ),
            waiting=F.collect_set(F.when(~is_closed, F.col("shelf"))),
            closing=F.collect_set(F.when(is_closed, F.col("shelf"))),
            messages=F.sum(F.when(is_closed, F.col("events"))),
            from_s=F.min(F.when(is_closed, bucket_s)),
            to_s=F.max(F.when(is_closed, bucket_s)),
            split=F.collect_set(
                F.when(is_closed & F.col("straggled"), F.unix_date(utc_day("first")))
            ),
            longest_s=F.max(seconds_between("started", "last")),
        )
        if metrics.get("closing"):
            closed_index_df = (
                index_slots.left_after(batch)
                .filter(is_closed)
                .select(*_PLACE, "started")
            )
            buffered_df = buffer_slots.read(metrics["closing"]).withColumnRenamed(
                "slot", "shelf"
            )
            pruned_df = buffered_df.filter(
                _build_time_pushdown_filter(metrics["from_s"], metrics["to_s"])
            )
            batch.append_to(
                table,
                transform(pruned_df.join(closed_index_df, _PLACE), metrics["messages"]),
            )

        split_days = (
            sorted({*before.split_days, *metrics.get("split", ())})
            if merge_sessions
            else []
        )
        max_session_s = max(before.longest_session_s, metrics.get("longest_s") or 0)
        if split_days and (
            progress.input_ended or batch.number % options.correct_every == 0
        ):
            margin_days = math.ceil((max_session_s + 2 * gap_s) / DAY_S)
            days = {
                day + offset
                for day in split_days
                for offset in range(-margin_days, margin_days + 1)
            }
            max_session_s = max(
                max_session_s, merge_sessions(table, batch.load_prefix, days, gap_s)
            )
            split_days = []
        active_slots = metrics.get("waiting", [])
        return replace(
            progress,
            shelves=active_slots,
            split_days=split_days,
            longest_session_s=max_session_s,
        )

    bucketed_df = messages.withColumn("bucket", floor_time("mg", gap_s))
    return _start(
        bucketed_df.withColumn("bucket_s", bucket_s), process_batch, options, gap_s
    )


def _build_time_pushdown_filter(from_s: int, to_s: int) -> Column:
    """Build a filter that lets Parquet skip row groups whose buckets are all outside this range.

    Spark cannot push down filters on timestamps in their default Parquet encoding, so buffer slots
    also store the bucket as epoch seconds. Slots without that column are read in full.
    """
    return F.isnull("bucket_s") | F.col("bucket_s").between(from_s, to_s)


def _update_session_index(
    waiting: DataFrame, staged_df: DataFrame, progress: _Progress, gap_s: float
) -> DataFrame:
    """Re-sessionize the open sessions' buckets with the new ones and flag ``closed`` sessions."""
    buffered_df = staged_df.withColumnRenamed("slot", "shelf")
    has_late_arrival = F.bool_or("straggled").alias("straggled")
    new_buckets_df = aggregate_time_buckets(
        buffered_df, ["hex", "shelf"], "mg", gap_s, has_late_arrival
    )
    index_df = sessionize_buckets(
        waiting.unionByName(new_buckets_df, allowMissingColumns=True), ["hex"], gap_s
    )
    return index_df.withColumn(
        "closed", progress.has_passed(shift_time(session_end_time(["hex"]), gap_s))
    )


def write_in_event_time_order(
    messages: DataFrame,
    transform: Transform,
    table: Table,
    options: StreamOptions,
    lookback_s: float,
    batch_filter: Callable[[MicroBatch, DataFrame], DataFrame] | None = None,
) -> StreamJob:
    """Append output for each of the on-time ``messages`` once all earlier ones have arrived.

    ``transform`` receives the messages flagged ``due`` plus those from the preceding ``lookback_s``,
    and returns output rows for the ``due`` ones. Only this short window is kept between batches.
    ``batch_filter`` optionally filters each batch's messages first.
    """
    spark = messages.sparkSession
    checkpoint = options.checkpoint
    staging_slots = _Slots(
        spark, f"{checkpoint}/inbox", build_schema(messages.schema, straggled=BOOLEAN)
    )
    buffer_slots = _Slots(
        spark, f"{checkpoint}/recent", build_schema(messages.schema, released=BOOLEAN)
    )

    def process_batch(batch: MicroBatch, before: _Progress) -> _Progress:
        staged_df, progress = _stage_batch(
            batch, before, staging_slots, 0, table, options
        )
        filtered_df = batch_filter(batch, staged_df) if batch_filter else staged_df
        new_df = filtered_df.select(*messages.columns, F.lit(False).alias("released"))
        buffered_df = buffer_slots.left_before(batch).unionByName(new_df)
        is_ready = progress.has_passed(F.col("mg"))
        is_emitted = F.col("released")
        batch.append_to(
            table, transform(buffered_df.withColumn("due", is_ready & ~is_emitted))
        )
        is_expired = shift_time("mg", lookback_s) < progress.horizon
        retained_df = buffered_df.filter(~F.coalesce(is_expired, F.lit(False))).hint(
            "rebalance"
        )
        buffer_slots.leave_after(
            batch, retained_df.withColumn("released", is_ready | is_emitted)
        )
        return progress

    return _start(messages, process_batch, options, reach_s=0)
