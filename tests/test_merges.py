"""Tests that table merges apply changes, preserve unaffected data and are idempotent."""

from pathlib import Path

from skytrace.jobs import merges
from skytrace.operators import nesting, sessions
from skytrace.operators.messages import parse_messages
from skytrace.plans.warehouse import copy_to_scratch_table
from skytrace.sources import layouts
from skytrace.sources.dataset import read_table
from skytrace.sources.tables import Table
from tests.builders import make_delivery, make_feed_df, make_flat_df, make_flat_row
from tests.comparison import assert_same_rows, to_sorted_rows

DAY_S = 86_400


def files(table: Table) -> set[Path]:
    return set(Path(table.path).rglob("*.parquet"))


def make_messages_df(spark, *offsets_s):
    return parse_messages(
        make_feed_df(spark, [make_delivery(i, s) for i, s in enumerate(offsets_s)])
    )


def to_flat_sessions(messages_df):
    return sessions.to_flat(sessions.sessionize(messages_df))


def test_merging_late_messages_matches_full_replay(spark):
    existing_offsets = (0, 100, 500, 5 * DAY_S)
    late_offsets = (50, 490, 900)
    table = copy_to_scratch_table(
        to_flat_sessions(make_messages_df(spark, *existing_offsets)), layouts.FLAT
    )
    unaffected_partition_files = {
        file for file in files(table) if "dmg=2020-12-07" in str(file)
    }

    summary_df = merges.merge_messages(
        make_messages_df(spark, *late_offsets, 50, 0), table
    )
    assert_same_rows(
        table.read(),
        to_flat_sessions(make_messages_df(spark, *existing_offsets, *late_offsets)),
    )
    assert to_sorted_rows(summary_df.drop("hex", "ended")) == [
        ("A00001 2020-12-02 12:00:00.000000", 2, 1, 1),
        ("A00001 2020-12-02 12:08:10.000000", 1, 1, 1),
        ("A00001 2020-12-02 12:15:00.000000", 0, 0, 1),
    ]
    assert unaffected_partition_files and unaffected_partition_files <= files(table)

    files_before = files(table)
    assert merges.merge_messages(
        make_messages_df(spark, *late_offsets), table
    ).isEmpty()
    assert files(table) == files_before


def test_merge_updates_session_across_date_partitions(spark):
    session_rows = [
        make_flat_row(seconds, sessionid="TBC") for seconds in range(0, 7 * DAY_S, 50)
    ]
    unaffected_rows = [
        make_flat_row(hex="a00001"),
        make_flat_row(tmg="noon"),
        make_flat_row(dmg=None),
    ]
    table = copy_to_scratch_table(
        make_flat_df(spark, session_rows + unaffected_rows), layouts.FLAT
    )
    merges.merge_messages(make_messages_df(spark, -1), table)
    assert to_sorted_rows(table.read().groupBy("sessionid").count()) == [
        ("A00001 2020-12-02 11:59:59.000000", len(session_rows) + 1),
        ("s", len(unaffected_rows)),
    ]


def test_merge_history_inserts_and_quarantines_idempotently(spark, awkward_dir):
    history_df = read_table(spark, awkward_dir, "historic")
    table = copy_to_scratch_table(
        read_table(spark, awkward_dir, "transponder"), layouts.FLAT
    )
    quarantine = Table.scratch(spark, layouts.QUARANTINED_RECORDS)

    assert not merges.merge_history(history_df, table, quarantine).isEmpty()
    assert quarantine.read().filter(
        "alt = 'ground' AND bad_columns LIKE '%alt%'"
    ).count() == (history_df.filter("alt = 'ground'").count())
    files_before = files(table), files(quarantine)
    assert merges.merge_history(history_df, table, quarantine).isEmpty()
    assert (files(table), files(quarantine)) == files_before


def test_migration_preserves_all_fields_and_reports_invalid_rows(spark, caplog):
    feed_df = make_feed_df(spark, [make_delivery(n, n * 40, alt=n) for n in (0, 1, 5)])
    valid_df = to_flat_sessions(parse_messages(feed_df))
    invalid_df = make_flat_df(
        spark,
        [
            make_flat_row(sessionid=None),
            make_flat_row(hex=None),
            make_flat_row(tmg=None),
        ],
    )
    table = Table.scratch(spark, layouts.NESTED)
    for _ in range(2):
        skipped_df = merges.migrate_to_nested(valid_df.union(invalid_df), table)
    assert_same_rows(nesting.unnest(table.read()), valid_df)
    assert_same_rows(skipped_df, invalid_df)
    assert "flat rows that fit no session: 3" in caplog.text
    assert (
        spark.read.parquet(f"{table.reports}/flat_rows_that_fit_no_session").count()
        == 2 * 3
    )


def test_registry_upsert_is_idempotent(spark, awkward_dir):
    registry_df = read_table(spark, awkward_dir, "aircraft_database")
    table = copy_to_scratch_table(registry_df, layouts.REGISTRY)
    exports_df = read_table(spark, awkward_dir, "registry_csv")

    upserted_df = merges.upsert_registry(exports_df, table)
    assert_same_rows(table.read(), upserted_df.select(*table.layout.schema.names))
    merges.upsert_registry(exports_df, table)
    assert_same_rows(table.read(), upserted_df.select(*table.layout.schema.names))
