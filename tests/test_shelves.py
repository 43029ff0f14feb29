"""Tests that session streams avoid unnecessary reads of buffered messages."""

import pytest
from pyspark.sql import DataFrame

from skytrace import schemas
from skytrace.operators import nesting, sessions
from skytrace.plans import live
from skytrace.sources import layouts
from skytrace.streaming import holdback, ingest
from tests.builders import at, make_delivery, write_dataset
from tests.comparison import assert_matches_sql
from tests.test_streaming import Rig


def make_edge_case_deliveries(offset_s: float) -> list[dict]:
    """Build synthetic deliveries: a duplicate, and payloads that are null, empty or lack an address."""
    malformed = [
        dict(message_id=-1, publish_time=at(offset_s), payload=p) for p in (None, b"")
    ]
    return [
        *[make_delivery(-2, offset_s)] * 2,
        make_delivery(-3, offset_s, hex=""),
        *malformed,
    ]


def write_legacy_checkpoint(missing_column: str, harness: Rig, monkeypatch) -> None:
    """Write a checkpoint whose files lack ``missing_column``, as in earlier versions."""
    original_slots = holdback._Slots

    def make_legacy_slots(spark, folder, schema):
        legacy_fields = {
            field.name: field.dataType
            for field in schema
            if field.name != missing_column
        }
        return original_slots(spark, folder, schemas.build_schema(**legacy_fields))

    with monkeypatch.context() as patch:
        patch.setattr(holdback, "_Slots", make_legacy_slots)
        harness.run_and_pause()


def count_scanned_buffer_rows(closed_df: DataFrame) -> int:
    """Run the buffer scan in isolation and count its rows, with only Parquet pushdown filters applied."""
    leaves = closed_df._jdf.queryExecution().sparkPlan().collectLeaves()
    scans = (leaves.apply(i) for i in range(leaves.size()))
    (scan,) = (scan for scan in scans if "mg" in scan.schema().fieldNames())
    (scan.executeColumnar() if scan.supportsColumnar() else scan.execute()).count()
    return scan.metrics().apply("numOutputRows").value()


def test_nesting_tasks_are_sized_without_a_counting_pass(spark, tmp_path, monkeypatch):
    original_to_nested, counts = nesting.to_nested, []

    def spy_to_nested(closed_df, count=None):
        counts.append(count)
        return original_to_nested(closed_df, count=count)

    monkeypatch.setattr(nesting, "to_nested", spy_to_nested)
    first_batch = [
        make_delivery(1, 0),
        *make_edge_case_deliveries(10),
        make_delivery(2, 5000),
        make_delivery(3, 5001),
    ]
    second_batch = [*make_edge_case_deliveries(5030), make_delivery(4, 9000)]
    harness = Rig(spark, tmp_path, ingest.ingest_nested, layouts.NESTED)
    harness.publish(*first_batch)
    harness.publish(*second_batch)
    harness.start().finish()

    assert counts == [3, 4, 1]
    data_dir = write_dataset(tmp_path, feed_messages=first_batch + second_batch)
    assert_matches_sql(harness.table.read(), live.STREAM_NESTED_SESSIONS_SQL, data_dir)


def test_stream_resumes_from_legacy_index_without_counts(spark, tmp_path, monkeypatch):
    harness = Rig(spark, tmp_path, ingest.ingest_nested, layouts.NESTED)
    harness.publish(make_delivery(1, 0, alt=1), make_delivery(2, 30, alt=2))
    write_legacy_checkpoint("events", harness, monkeypatch)
    harness.start().finish()
    assert [
        row.alt for row in harness.table.read().select("transponder.alt").collect()
    ] == [[1, 2]]


@pytest.mark.parametrize("timestamps", ["INT96", "TIMESTAMP_MICROS"])
def test_closing_last_session_avoids_full_buffer_scan(
    spark, tmp_path, monkeypatch, timestamps
):
    original_to_flat = sessions.to_flat
    scanned_row_counts = []
    num_messages = 45_000

    def spy_to_flat(closed_df):
        scanned_row_counts.append(count_scanned_buffer_rows(closed_df))
        return original_to_flat(closed_df)

    monkeypatch.setattr(sessions, "to_flat", spy_to_flat)
    isolated_spark = spark.newSession()
    isolated_spark.conf.set("spark.sql.parquet.outputTimestampType", timestamps)
    deliveries = [
        *(make_delivery(n, n / 10) for n in range(num_messages)),
        *make_edge_case_deliveries(9000),
    ]
    harness = Rig(isolated_spark, tmp_path, ingest.ingest_flat, layouts.FLAT)
    harness.publish(*deliveries)
    harness.start().finish()

    first_scan_rows, last_scan_rows = scanned_row_counts
    assert first_scan_rows >= num_messages and 0 < last_scan_rows < num_messages / 2
    data_dir = write_dataset(tmp_path, feed_messages=deliveries)
    assert_matches_sql(harness.table.read(), live.STREAM_FLAT_SESSIONS_SQL, data_dir)


def test_stream_resumes_from_legacy_buffer_without_bucket_numbers(
    spark, tmp_path, monkeypatch
):
    harness = Rig(spark, tmp_path, ingest.ingest_flat, layouts.FLAT)
    harness.publish(make_delivery(1, 0, alt=1))
    write_legacy_checkpoint("bucket_s", harness, monkeypatch)
    harness.publish(make_delivery(2, 30, alt=2))
    harness.start().finish()
    assert harness.rows("alt") == [(1,), (2,)]
