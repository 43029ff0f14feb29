"""Tests for compacting a live table and archiving old partitions, including failure recovery."""

import datetime
import math
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from skytrace.jobs import loads, upkeep
from skytrace.operators import history
from skytrace.plans.warehouse import generate_namespace_name
from skytrace.sources import files, layouts
from skytrace.sources.tables import Table
from skytrace.sources.warehouse import Warehouse
from tests.builders import DAY, make_flat_df, make_flat_row
from tests.comparison import assert_same_rows

DAY_S = 86_400


@pytest.fixture
def table(spark, tmp_path) -> Table:
    return Warehouse.create(spark, generate_namespace_name(), str(tmp_path)).transponder


def list_partition_files(tmp_path: Path, day: str = "*") -> set[Path]:
    return set(tmp_path.glob(f"transponder/dmg={day}/*/*.parquet"))


def fail_at_move(monkeypatch, fail_after: int) -> None:
    original_move = files.move
    allowed_calls = iter(range(fail_after))

    def failing_move(*args):
        if next(allowed_calls, None) is None:
            raise OSError("failure injected by the test")
        original_move(*args)

    monkeypatch.setattr(files, "move", failing_move)


def test_compaction_only_rewrites_partitions_with_new_loads_and_is_idempotent(
    spark, table, tmp_path
):
    initial_rows = [make_flat_row(DAY_S), make_flat_row(dmg=None)]
    batches = [[make_flat_row(n, hex=f"A0000{k}") for k in (3, 1, 2)] for n in range(3)]
    batches[0] += [make_flat_row(2 * DAY_S), make_flat_row(dmg=None)]
    table.append(make_flat_df(spark, initial_rows))
    for batch_id, rows in enumerate(batches):
        table.append(make_flat_df(spark, rows), f"stream-{batch_id}")
    untouched_files = list_partition_files(tmp_path, "2020-12-03")

    assert upkeep.recluster(table) == [
        "2020-12-02",
        "2020-12-04",
        "__HIVE_DEFAULT_PARTITION__",
    ]
    expected_df = make_flat_df(spark, sum(batches, initial_rows))
    assert_same_rows(table.read(), expected_df)
    assert spark.read.parquet(table.path).count() == expected_df.count()
    (compacted_file,) = list_partition_files(tmp_path, "2020-12-02")
    addresses = pq.ParquetFile(compacted_file).read()["hex"].to_pylist()
    assert (
        addresses == sorted(addresses)
        and list_partition_files(tmp_path, "2020-12-03") == untouched_files
    )

    files_before = list_partition_files(tmp_path)
    assert (
        upkeep.recluster(table) == [] and list_partition_files(tmp_path) == files_before
    )


@pytest.mark.parametrize("moves_made", [0, 2])
def test_interrupted_compaction_completes_on_retry(
    spark, table, monkeypatch, moves_made
):
    df = make_flat_df(spark, [make_flat_row(), make_flat_row()])
    for _ in range(2):
        table.append(df)
    with monkeypatch.context() as patch, pytest.raises(OSError, match="injected"):
        fail_at_move(patch, moves_made)
        upkeep.recluster(table)
    upkeep.recluster(table)
    assert_same_rows(table.read(), df.union(df))
    assert len(table.loads(table.days())) == 1


def test_archive_round_trips_and_skips_unarchivable_partitions(
    spark, table, tmp_path, monkeypatch
):
    archivable_rows = [
        make_flat_row(
            cs="", hex=" a1", lat=1e-7, lng=-0.1 - 0.2, alt=-(2**63), tml=None
        )
    ] * 2
    unarchivable_rows = [
        make_flat_row(DAY_S, lat=math.nan),
        make_flat_row(DAY_S, tmg="12:00:00"),
    ]
    retained_rows = [
        *unarchivable_rows,
        make_flat_row(DAY_S),
        make_flat_row(2 * DAY_S),
        make_flat_row(dmg=None),
    ]
    table.append(make_flat_df(spark, archivable_rows + retained_rows))
    retained_files = list_partition_files(tmp_path) - list_partition_files(
        tmp_path, str(DAY)
    )
    archive_dir = str(tmp_path / "archives")
    cutoff = DAY + datetime.timedelta(days=2)

    with monkeypatch.context() as patch, pytest.raises(OSError, match="injected"):
        fail_at_move(patch, 2)
        upkeep.archive_days(table, archive_dir, cutoff)
    assert upkeep.archive_days(table, archive_dir, cutoff) == []

    assert_same_rows(table.read(), make_flat_df(spark, retained_rows))
    assert list_partition_files(tmp_path) == retained_files
    restored_table = Table.scratch(spark, layouts.FLAT)
    loads.backfill_files(upkeep.archive_pattern(archive_dir), restored_table)
    assert_same_rows(restored_table.read(), make_flat_df(spark, archivable_rows))
    report_df = spark.read.parquet(
        f"{table.reports}/rows_that_keep_their_day_from_being_archived"
    )
    assert_same_rows(report_df.drop("run"), make_flat_df(spark, unarchivable_rows * 2))


def test_partition_is_retained_if_archive_verification_fails(
    spark, table, tmp_path, monkeypatch
):
    table.append(make_flat_df(spark, [make_flat_row(cs="")]))
    to_text = history.to_text_records
    lossy_callsign = F.nullif("cs", F.lit(""))
    monkeypatch.setattr(
        history,
        "to_text_records",
        lambda df: to_text(df).withColumn("cs", lossy_callsign),
    )
    with pytest.raises(OSError, match="do not match"):
        upkeep.archive_days(table, str(tmp_path / "archives"), datetime.date.max)
    assert table.read().count() == 1 and not list(tmp_path.glob("archives/*/*.avro"))
