"""Lifecycle management for streaming jobs with idempotent sinks."""

import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import Future
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from skytrace.sources.files import make_dirs, write_marker
from skytrace.sources.tables import LOAD_ID, Table
from skytrace.streaming.echo import print_rows

# The broker redelivers unacknowledged messages after 300 s; twice that covers a second attempt.
MAX_OUT_OF_ORDER_S = 600
STREAM_LOAD = "stream"


@dataclass(frozen=True)
class StreamOptions:
    """Streaming job configuration. Restarting with the same ``checkpoint`` resumes the job.

    ``interval_s`` is the trigger interval; longer intervals write fewer, larger files.
    ``disorder_s`` is the allowed lateness relative to the latest ``publish_time`` seen so far.
    Sessions split by messages that exceed the allowed lateness are merged every
    ``correct_every`` batches and at end of input.
    ``echo`` also prints each written row as a JSON line; large batches are printed on the executors.
    """

    checkpoint: str
    interval_s: float = 0
    disorder_s: float = MAX_OUT_OF_ORDER_S
    echo: bool = False
    correct_every: int = 60


@dataclass(frozen=True)
class MicroBatch:
    """One micro-batch of a streaming job. All of the job's load IDs start with ``load_prefix``."""

    rows: DataFrame
    number: int
    load_prefix: str
    echo: bool = False

    @property
    def load_id(self) -> str:
        """Load ID that is unique per batch and stable across retries."""
        return f"{self.load_prefix}-{self.number}"

    def append_to(
        self, table: Table, output_df: DataFrame, load_id: str | None = None
    ) -> None:
        """Append ``output_df`` idempotently, replacing rows from any earlier attempt at this batch."""
        # A stateful stream's SparkSession has AQE disabled and would write one file per state
        # partition. A union inherits its left side's session, so use it to switch to the table's.
        empty_df = table.spark.range(0).drop("id")
        load_id = load_id or self.load_id
        table.append(empty_df.unionByName(output_df, allowMissingColumns=True), load_id)
        if self.echo:
            written_df = table.scan().filter(F.col(LOAD_ID) == load_id)
            print_rows(written_df.select(*table.layout.schema.names))


@dataclass(frozen=True)
class EndOfInput:
    """A control stream that signals end of input to a job through marker files.

    Markers are tracked in the query's offset log, so each is processed exactly once.
    """

    spark: SparkSession
    folder: str

    def notices(self) -> DataFrame:
        make_dirs(self.spark, self.folder)
        return self.spark.readStream.text(self.folder).select(
            F.lit(True).alias("end_of_input")
        )

    def announce(self) -> None:
        write_marker(self.spark, self.folder, uuid.uuid4().hex)


@dataclass(frozen=True)
class StreamJob:
    """A handle to a running streaming job."""

    query: StreamingQuery
    end_of_input: EndOfInput | None = None

    def catch_up(self) -> None:
        """Block until all available input has been processed."""
        self.query.processAllAvailable()

    def stop(self) -> None:
        """Stop the query. Open sessions remain in the checkpoint and resume on restart."""
        self.query.stop()

    def finish(self) -> None:
        """Drain the job at end of input: process remaining rows, flush open state and stop."""
        try:
            self.catch_up()
            if self.end_of_input:
                self.end_of_input.announce()
                self.catch_up()
        finally:
            self.stop()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a micro-batch for reuse across Spark jobs, and unpersist it on exit."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def start_query(
    stream_df: DataFrame,
    handler: Callable[[MicroBatch], None],
    options: StreamOptions,
    mode: str = "append",
) -> StreamingQuery:
    """Start a streaming query that calls ``handler`` on each micro-batch of ``stream_df``."""
    query_id: Future[str] = Future()

    def write_batch(rows: DataFrame, batch_id: int) -> None:
        handler(
            MicroBatch(
                rows, batch_id, f"{STREAM_LOAD}-{query_id.result()}", options.echo
            )
        )

    query = (
        stream_df.writeStream.foreachBatch(write_batch)
        .outputMode(mode)
        .option("checkpointLocation", f"{options.checkpoint}/query")
        .trigger(processingTime=f"{round(options.interval_s * 1000)} milliseconds")
        .start()
    )
    query_id.set_result(query.id)
    return query
