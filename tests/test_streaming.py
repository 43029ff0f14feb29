"""Tests for streaming jobs across multiple micro-batches, restarts and failures."""

import os
from functools import partial
from pathlib import Path
from random import Random

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from skytrace import schemas
from skytrace.jobs import merges, replay, upkeep
from skytrace.operators import nesting
from skytrace.operators.paths import build_nested_paths
from skytrace.plans import live
from skytrace.plans.ingest import QUARANTINE_PAYLOADS_SQL
from skytrace.plans.stages.sessions import EMIT_CLOSED_SESSIONS_SQL
from skytrace.sources import layouts
from skytrace.sources.dataset import read_table
from skytrace.sources.feed import stream_capture, stream_feed
from skytrace.sources.tables import Table
from skytrace.streaming import ingest, monitors, tracks
from skytrace.streaming.holdback import get_late_arrivals_table
from skytrace.streaming.runner import MAX_OUT_OF_ORDER_S, StreamOptions
from tests.builders import (
    make_arrow_table,
    at,
    make_delivery,
    make_flat_df,
    make_flat_row,
    make_wire_line,
    write_dataset,
)
from tests.comparison import (
    assert_matches_sql,
    assert_same_rows,
    connect,
    to_sorted_rows,
)

JOBS = {
    ingest.ingest_flat: (layouts.FLAT, live.STREAM_FLAT_SESSIONS_SQL),
    ingest.ingest_nested: (layouts.NESTED, live.STREAM_NESTED_SESSIONS_SQL),
    ingest.capture_late: (layouts.LATE_MESSAGES, live.STREAM_LATE_MESSAGES_SQL),
    ingest.capture_rejects: (layouts.QUARANTINED_PAYLOADS, QUARANTINE_PAYLOADS_SQL),
    ingest.land_once: (layouts.RAW_FEED, "SELECT DISTINCT * FROM feed_messages"),
    ingest.log_sessions: (layouts.SESSION_LOG, EMIT_CLOSED_SESSIONS_SQL),
    monitors.monitor_feed: (layouts.FEED_HEALTH, live.STREAM_FEED_HEALTH_SQL),
    monitors.count_traffic: (layouts.WINDOW_TRAFFIC, live.STREAM_TRAFFIC_WINDOWS_SQL),
    monitors.track_aircraft: (layouts.LIVE_AIRCRAFT, live.STREAM_LIVE_AIRCRAFT_SQL),
    tracks.alert_emergencies: (
        layouts.EMERGENCY_ALERTS,
        live.STREAM_EMERGENCY_ALERTS_SQL,
    ),
    tracks.pair_velocities: (
        layouts.POSITION_VELOCITY,
        live.STREAM_POSITION_VELOCITY_SQL,
    ),
    tracks.draw_low_flying: (
        layouts.LOW_SEGMENTS,
        live.STREAM_LOW_ALTITUDE_SEGMENTS_SQL,
    ),
}


class Rig:
    """Runs a job with its own input directory, table and checkpoint, one micro-batch per published file."""

    def __init__(self, spark, base_dir: Path, job, layout, **options):
        self.spark = spark
        self.job = job
        self.inbox = base_dir / "inbox"
        self.inbox.mkdir()
        self.table = Table.open(spark, str(base_dir / "table"), layout)
        self.options = StreamOptions(str(base_dir / "checkpoint"), **options)

    def publish(self, *deliveries: dict) -> None:
        file_index = len(list(self.inbox.iterdir()))
        file = self.inbox / f"{file_index}.parquet"
        pq.write_table(make_arrow_table(schemas.FEED, list(deliveries)), file)
        os.utime(file, (file_index + 1, file_index + 1))

    def start(self):
        feed_df = stream_feed(self.spark, str(self.inbox), files_per_batch=1)
        return self.job(feed_df, self.table, self.options)

    def run_and_pause(self) -> None:
        job = self.start()
        job.catch_up()
        job.stop()

    def rows(self, *columns) -> list[tuple]:
        return sorted(to_sorted_rows(self.table.read().select(*columns)))


def simulate_out_of_order_feed(data_dir: str) -> list[dict]:
    """Return deliveries sorted by publish time plus a random delay of up to ``MAX_OUT_OF_ORDER_S``."""
    rng = Random(5)
    deliveries = pq.read_table(f"{data_dir}/feed_messages.parquet").to_pylist()

    def sample_arrival_time(row: dict) -> float:
        return row["publish_time"].timestamp() + rng.uniform(0, MAX_OUT_OF_ORDER_S)

    return sorted(deliveries, key=sample_arrival_time)


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_micro_batching_and_restart_do_not_change_result(
    spark, awkward_dir, tmp_path, job
):
    layout, reference_sql = JOBS[job]
    if job is tracks.alert_emergencies:
        job = partial(job, registry=read_table(spark, awkward_dir, "aircraft_database"))
    harness = Rig(spark, tmp_path, job, layout)
    deliveries = simulate_out_of_order_feed(awkward_dir)
    harness.publish(*deliveries[:120])
    harness.publish(*deliveries[120:390])
    harness.run_and_pause()
    harness.publish(*deliveries[390:430])
    harness.publish(*deliveries[430:])
    harness.start().finish()

    result_df = harness.table.read()
    if layout is layouts.WINDOW_TRAFFIC:
        result_df = monitors.aggregate_receiver_traffic(result_df)
    if layout is layouts.QUARANTINED_PAYLOADS:
        result_df = result_df.withColumn("payload_bytes", F.octet_length("payload"))
    with connect(awkward_dir) as connection:
        expected = connection.sql(reference_sql).to_arrow_table()
    assert expected.num_rows
    assert_same_rows(result_df.select(*expected.column_names), expected)


def test_session_is_written_only_after_it_closes(spark, tmp_path):
    harness = Rig(spark, tmp_path, ingest.ingest_flat, layouts.FLAT, disorder_s=0)
    harness.publish(
        make_delivery(1, 0, delay_s=0),
        make_delivery(2, 119.999, delay_s=0, hex="B00002"),
    )
    harness.run_and_pause()
    assert harness.rows("hex") == []
    harness.publish(make_delivery(3, 120, delay_s=0, hex="B00002"))
    harness.run_and_pause()
    assert harness.rows("hex") == [("A00001",)]


def test_batch_retry_after_post_write_failure_is_idempotent(
    spark, tmp_path, monkeypatch
):
    harness = Rig(spark, tmp_path, ingest.ingest_flat, layouts.FLAT)
    harness.table.append(make_flat_df(spark, [make_flat_row(alt=0)]))
    harness.publish(make_delivery(1, 0, alt=1))
    harness.run_and_pause()
    harness.publish(make_delivery(2, 30, alt=2), make_delivery(3, 5000, alt=3))
    original_append = Table.append

    def append_and_fail(*args):
        original_append(*args)
        raise RuntimeError("failure injected by the test")

    with monkeypatch.context() as patch:
        patch.setattr(Table, "append", append_and_fail)
        with pytest.raises(StreamingQueryException, match="injected"):
            harness.run_and_pause()
    assert harness.rows("alt") == [(0,), (1,), (2,)]
    harness.start().finish()
    assert harness.rows("alt") == [(0,), (1,), (2,), (3,)]


@pytest.mark.parametrize(
    "job",
    [
        ingest.ingest_flat,
        ingest.ingest_nested,
        monitors.monitor_feed,
        monitors.count_traffic,
    ],
    ids=lambda job: job.__name__,
)
def test_result_is_independent_of_delivery_order(spark, tmp_path, job):
    midnight_s, month_s = 12 * 3600, 30 * 86_400
    offsets_s = [
        *range(0, 2000, 40),
        *range(midnight_s - 900, midnight_s + 900, 50),
        5000,
        5060,
        month_s,
    ]
    deliveries = [make_delivery(n, s, alt=n, fid=n) for n, s in enumerate(offsets_s)]
    deliveries += deliveries[:2]
    layout, reference_sql = JOBS[job]
    harness = Rig(spark, tmp_path, job, layout, correct_every=2)
    for start in (2, 1, 0):
        harness.publish(*deliveries[start::3])
    harness.start().finish()

    result_df = harness.table.read()
    if layout is layouts.WINDOW_TRAFFIC:
        result_df = monitors.aggregate_receiver_traffic(result_df)
    assert_matches_sql(
        result_df, reference_sql, write_dataset(tmp_path, feed_messages=deliveries)
    )


def test_correction_preserves_rows_from_other_writers_after_reclustering(
    spark, tmp_path
):
    harness = Rig(spark, tmp_path, ingest.ingest_flat, layouts.FLAT)
    earlier_session_id, later_session_id = (
        f"A00001 2020-12-02 12:00:{second}.000000" for second in ("00", "10")
    )
    harness.table.append(
        make_flat_df(spark, [make_flat_row(10, sessionid=later_session_id, alt=0)])
    )
    harness.publish(
        make_delivery(1, 10, alt=1), make_delivery(2, 800, alt=2, hex="B00002")
    )
    harness.run_and_pause()
    assert upkeep.recluster(harness.table) == ["2020-12-02"]
    harness.publish(make_delivery(3, 0, alt=3))
    harness.start().finish()
    session_id_by_alt = dict(harness.rows("alt", "sessionid"))
    assert [session_id_by_alt[alt] for alt in (0, 1, 3)] == [
        later_session_id,
        earlier_session_id,
        earlier_session_id,
    ]


@pytest.mark.parametrize(
    "job",
    [tracks.pair_velocities, tracks.draw_low_flying],
    ids=lambda job: job.__name__,
)
def test_late_arrivals_are_stored_and_logged(spark, tmp_path, caplog, job):
    harness = Rig(spark, tmp_path, job, JOBS[job][0])
    position = dict(lat=1, lng=1, alt=0)
    harness.publish(make_delivery(1, 5000, **position))
    harness.publish(
        make_delivery(2, 5000 - MAX_OUT_OF_ORDER_S, **position),
        make_delivery(3, 4999 - MAX_OUT_OF_ORDER_S, **position),
    )
    harness.run_and_pause()
    late_arrivals = get_late_arrivals_table(harness.table)
    assert to_sorted_rows(late_arrivals.read().select("message_id")) == [(3,)]
    assert f"stragglers: 1, listed in {late_arrivals.path}" in caplog.text


def test_finished_job_can_resume_and_echo_prints_untruncated_rows(
    spark, tmp_path, capsys
):
    harness = Rig(spark, tmp_path, ingest.ingest_nested, layouts.NESTED, echo=True)
    harness.publish(
        *(make_delivery(n, n % 30 * 1000 + n // 30, cs=f"ECHO{n}.") for n in range(300))
    )
    harness.start().finish()
    stdout = capsys.readouterr().out
    assert len(stdout.splitlines()) == 30 and all(
        f"ECHO{n}." in stdout for n in range(300)
    )
    harness.publish(make_delivery(300, 29_020), make_delivery(301, 30_000))
    harness.start().finish()
    assert harness.rows("window_start") == [(at(n * 1000),) for n in range(31)]


def test_batch_retry_after_reclustering_is_idempotent(spark, tmp_path):
    harness = Rig(spark, tmp_path, ingest.ingest_flat, layouts.FLAT)
    harness.publish(
        make_delivery(1, 0, alt=1),
        make_delivery(2, 86_400, alt=2),
        make_delivery(3, 99_000, alt=3),
    )
    harness.run_and_pause()
    for commit_file in (tmp_path / "checkpoint" / "query" / "commits").iterdir():
        commit_file.unlink()  # Simulate a crash just before the batch is committed.
    assert upkeep.recluster(harness.table, at(0).date()) == ["2020-12-02"]
    harness.start().finish()
    assert harness.rows("alt") == [(1,), (2,), (3,)]


def test_job_archives_unrelated_checkpoint_files_instead_of_deleting(spark, tmp_path):
    harness = Rig(spark, tmp_path, ingest.ingest_flat, layouts.FLAT)
    buffer_dir = tmp_path / "checkpoint" / "shelves"
    (buffer_dir / "slot=0").mkdir(parents=True)
    (buffer_dir / "slot=0" / "notes.txt").write_text("not this job's")
    harness.publish(make_delivery(1, 0, alt=1))
    harness.start().finish()
    assert harness.rows("alt") == [(1,)]
    (archived_file,) = tmp_path.glob("checkpoint/_retired/*/notes.txt")
    assert archived_file.read_text() == "not this job's"


def test_long_session_is_one_nested_row_in_stream_replay_and_migration(spark, tmp_path):
    harness = Rig(spark, tmp_path, ingest.ingest_nested, layouts.NESTED)
    num_messages = 60_000
    harness.publish(
        *(make_delivery(n, n / 10, lat=1, lng=1) for n in range(num_messages))
    )
    harness.start().finish()
    replayed_table, migrated_table = (
        Table.scratch(spark, layouts.NESTED) for _ in range(2)
    )
    replay.replay_nested(spark.read.parquet(str(harness.inbox)), replayed_table)
    merges.migrate_to_nested(nesting.unnest(replayed_table.read()), migrated_table)
    for table in (harness.table, replayed_table, migrated_table):
        stored_df = spark.read.parquet(table.path).drop(*layouts.NESTED.partitions)
        assert stored_df.columns == schemas.NESTED.names
        assert [row.path_length for row in build_nested_paths(stored_df).collect()] == [
            num_messages
        ]


def test_far_future_event_time_does_not_make_other_messages_late(spark, tmp_path):
    harness = Rig(spark, tmp_path, ingest.ingest_flat, layouts.FLAT, disorder_s=0)
    harness.publish(
        make_delivery(1, 0), make_delivery(2, 1, dmg="2030/01/01", hex="B00002")
    )
    harness.publish(make_delivery(3, 30))
    harness.start().finish()
    assert harness.rows("sessionid") == [("A00001 2020-12-02 12:00:00.000000",)] * 2


def test_redelivery_is_deduplicated_regardless_of_delay(spark, tmp_path):
    harness = Rig(spark, tmp_path, ingest.land_once, layouts.RAW_FEED)
    harness.publish(make_delivery(1, 0), make_delivery(1, 0))
    harness.publish(make_delivery(9, 400 * 86_400))
    harness.publish(make_delivery(1, 0), make_delivery(2, 0))
    harness.start().finish()
    assert harness.rows("message_id") == [(1,), (2,), (9,)]


def test_emergency_alert_repeats_only_after_squawk_change_or_ten_minute_gap(
    spark, awkward_dir, tmp_path
):
    registry_df = read_table(spark, awkward_dir, "aircraft_database")
    job = partial(tracks.alert_emergencies, registry=registry_df)
    harness = Rig(spark, tmp_path, job, layouts.EMERGENCY_ALERTS, disorder_s=0)
    harness.publish(
        make_delivery(1, 0, sq=7700), make_delivery(2, 500, sq=1200, hex="B00002")
    )
    harness.publish(make_delivery(1, 0, sq=7700), make_delivery(3, 599.999, sq=7700))
    harness.publish(
        make_delivery(4, 1199.999, sq=7700), make_delivery(5, 1200, sq=7600)
    )
    harness.publish(make_delivery(6, 86_400, sq=1200))
    harness.publish(
        make_delivery(1, 0, sq=7700),
        make_delivery(3, 599.999, sq=7700),
        make_delivery(5, 1200, sq=7600),
    )
    harness.start().finish()
    assert harness.rows("message_id", "operator") == [
        (1, "Ålpha"),
        (4, "Ålpha"),
        (5, "Ålpha"),
    ]


def test_open_session_is_buffered_once_and_freed_slots_are_reused(spark, tmp_path):
    harness = Rig(spark, tmp_path, ingest.ingest_flat, layouts.FLAT, disorder_s=0)
    buffer_dir = tmp_path / "checkpoint" / "shelves"
    for n in range(3):
        harness.publish(make_delivery(n, n * 50))
    harness.run_and_pause()
    assert [
        pq.ParquetFile(f).metadata.num_rows for f in buffer_dir.rglob("*.parquet")
    ] == [1, 1, 1]

    for n in (3, 4, 5):
        harness.publish(make_delivery(n, n * 1000))
    harness.start().finish()
    assert len(list(buffer_dir.iterdir())) == 4
    session_sizes_df = harness.table.read().groupBy("sessionid").count()
    assert [size for _, size in to_sorted_rows(session_sizes_df)] == [3, 1, 1, 1]


def test_live_table_retains_inactive_aircraft_with_bounded_load_count(spark, tmp_path):
    job = partial(monitors.track_aircraft, snapshot_every=2)
    harness = Rig(spark, tmp_path, job, layouts.LIVE_AIRCRAFT)
    harness.publish(make_delivery(0, 0, hex="B00002", alt=100))
    harness.publish(make_delivery(1, 0, hex="C00003", alt=200))
    for n in range(2, 7):
        harness.publish(make_delivery(n, n, alt=n))
    harness.publish(make_delivery(7, 0, delay_s=9000, alt=999))
    harness.start().finish()
    assert harness.rows("hex", "alt") == [
        ("A00001", 6),
        ("B00002", 100),
        ("C00003", 200),
    ]
    assert len(list(Path(harness.table.path).glob("load_id=*"))) == 3


def test_backfilled_capture_is_fully_ingested(spark, tmp_path):
    harness = Rig(spark, tmp_path, ingest.ingest_flat, layouts.FLAT)
    lines = [make_wire_line(second, alt=second) for second in range(300)]
    future_dated_line = make_wire_line(0, dmg="2999/01/01", alt=300)
    for file_index, file_lines in enumerate(
        [[*lines[:150], future_dated_line, "STA,,1"], lines[150:]]
    ):
        file = harness.inbox / f"{file_index}.txt"
        mtime = at(86_400 + file_index).timestamp()
        file.write_text("\r\n".join(file_lines))
        os.utime(file, (mtime, mtime))
    feed_df = stream_capture(spark, str(harness.inbox), bytes_per_batch=100)
    job = ingest.ingest_flat(feed_df, harness.table, harness.options)
    job.finish()
    assert job.query.lastProgress.batchId >= 2
    assert harness.rows("alt") == [(alt,) for alt in range(301)]
    assert get_late_arrivals_table(harness.table).read().isEmpty()


def test_buffered_messages_survive_restart_with_different_gap(spark, tmp_path):
    harness = Rig(spark, tmp_path, ingest.ingest_flat, layouts.FLAT)
    harness.publish(make_delivery(1, 70))
    harness.run_and_pause()
    harness.job = partial(ingest.ingest_flat, gap_s=120)
    harness.publish(make_delivery(2, 170))
    harness.start().finish()
    assert harness.rows("sessionid") == [("A00001 2020-12-02 12:01:10.000000",)] * 2


def test_stateful_job_writes_small_batch_to_single_file(spark, tmp_path):
    harness = Rig(spark, tmp_path, monitors.track_aircraft, layouts.LIVE_AIRCRAFT)
    harness.publish(*(make_delivery(n, 0, hex=f"{n:06X}") for n in range(50)))
    harness.start().finish()
    assert len(list(Path(harness.table.path).rglob("*.parquet"))) == 1
