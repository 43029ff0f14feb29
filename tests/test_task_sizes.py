"""Tests that larger inputs increase task count rather than task size, without changing results."""

from contextlib import ExitStack, contextmanager
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skytrace import tasks
from skytrace.jobs import merges, upkeep
from skytrace.models.landing import approach_observations
from skytrace.operators import nesting
from skytrace.plans.stages.storage import (
    create_tables,
    create_scratch_warehouse,
    table_scan,
)
from skytrace.sources import layouts
from skytrace.sources.dataset import read_table
from skytrace.sources.tables import Table
from tests.builders import DAY, make_flat_df, make_flat_row, write_dataset
from tests.comparison import assert_same_rows, to_sorted_rows

ROWS = 24_000
TASK_ROWS = 1000
PARTITION_SIZE = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
SPLIT_SIZE = "spark.sql.files.maxPartitionBytes"


@contextmanager
def small_tasks(spark: SparkSession):
    spark.conf.set(tasks.TASK_ROWS_SETTING, TASK_ROWS)
    try:
        yield
    finally:
        spark.conf.unset(tasks.TASK_ROWS_SETTING)


def make_arrivals_df(spark: SparkSession, session_length: int = 20) -> DataFrame:
    """Build synthetic traffic with a message every three seconds and a landing every twentieth message."""
    address = F.format_string("%06X", F.floor(F.col("id") / session_length))
    column_overrides = {
        "hex": address,
        "tmg": F.expr(
            "printf('%02d:%02d:%02d.000000', id div 1200, id div 20 % 60, id % 20 * 3)"
        ),
        "alt": (19 - F.col("id") % 20) * 100,
        "gnd": (F.col("id") % 20 == 19).cast("long"),
        "fid": F.sha2(F.col("id").cast("string"), 256),
    }
    template_df = F.broadcast(make_flat_df(spark, [make_flat_row()]))
    return (
        spark.range(ROWS, numPartitions=12)
        .crossJoin(template_df)
        .withColumns(column_overrides)
        .drop("id")
    )


def max_partition_rows(df: DataFrame) -> int:
    return df.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]


def max_file_rows(table: Table) -> int:
    """Return the largest row count per file. All rows share one day, so each task writes one file."""
    return (
        table.scan()
        .groupBy("_metadata.file_path")
        .count()
        .agg(F.max("count"))
        .first()[0]
    )


def write_single_file_dataset(
    flat_df: DataFrame, output_dir: Path, row_group_size: int = ROWS
) -> str:
    """Write a dataset whose flat table is a single file. Spark reads each row group in one task."""
    data_dir = write_dataset(output_dir)
    pq.write_table(
        flat_df.toArrow(),
        output_dir / "transponder.parquet",
        row_group_size=row_group_size,
    )
    return data_dir


def count_rows_per_file(df: DataFrame) -> list[int]:
    return [pq.read_metadata(file).num_rows for file in df.inputFiles()]


@pytest.mark.parametrize("session_length", [20, ROWS])
def test_approach_observations_have_bounded_task_size(spark, session_length):
    flat_df = make_arrivals_df(spark, session_length)
    with small_tasks(spark):
        observations_df = approach_observations(flat_df)
    assert observations_df.count() == ROWS * 19 // 20
    assert max_partition_rows(observations_df) < 2.5 * TASK_ROWS
    assert_same_rows(observations_df, approach_observations(flat_df))


def test_large_date_partition_is_appended_and_reclustered_with_bounded_task_size(spark):
    flat_df = make_arrivals_df(spark)
    table = Table.scratch(spark, layouts.FLAT)
    with small_tasks(spark):
        table.append(flat_df, "stream-0")
        assert max_file_rows(table) < 1.5 * TASK_ROWS
        assert upkeep.recluster(table) == ["2020-12-02"]
    assert max_file_rows(table) < 1.5 * TASK_ROWS
    assert_same_rows(table.read(), flat_df)


@pytest.mark.parametrize(
    "own, used", [(None, "64000"), ("1GB", "64000"), ("2k", "2048")]
)
def test_last_overlapping_write_restores_partition_size(spark, own, used):
    isolated_spark = spark.newSession()
    if own:
        isolated_spark.conf.set(PARTITION_SIZE, own)
    with small_tasks(isolated_spark), ExitStack() as first_write, pytest.raises(
        OSError, match="injected"
    ):
        first_write.enter_context(tasks.small_partitions(isolated_spark))
        with tasks.small_partitions(isolated_spark):
            first_write.close()
            assert isolated_spark.conf.get(PARTITION_SIZE) == used
            raise OSError("failure injected by the test")
    assert isolated_spark.conf.get(PARTITION_SIZE, None) == own


def test_warehouse_append_bounds_task_size_for_single_aircraft(spark):
    warehouse = create_scratch_warehouse(spark)
    with small_tasks(spark):
        warehouse.transponder.append(make_arrivals_df(spark, session_length=ROWS))
    assert max_file_rows(warehouse.transponder) < 2.5 * TASK_ROWS
    assert ("transponder", DAY, ROWS, 1) in to_sorted_rows(warehouse.contents())


def test_sessions_are_migrated_and_nested_with_bounded_task_size(spark, monkeypatch):
    table = Table.scratch(spark, layouts.NESTED)
    original_append = Table.append
    sessions_per_task = []

    def spy_append(self, df, load_id):
        sessions_per_task.append(max_partition_rows(df))
        original_append(self, df, load_id)

    monkeypatch.setattr(Table, "append", spy_append)
    with small_tasks(spark):
        merges.migrate_to_nested(make_arrivals_df(spark), table)
        round_trip_df = nesting.to_nested(
            nesting.explode_messages(table.read()), session="window_start"
        )
    assert (
        20 * max(*sessions_per_task, max_partition_rows(round_trip_df))
        < 1.5 * TASK_ROWS
    )
    assert nesting.explode_messages(table.read()).count() == ROWS
    assert_same_rows(round_trip_df, table.read())


def test_table_scan_returns_all_rows_written_by_small_tasks(spark, tmp_path):
    flat_df = make_arrivals_df(spark)
    flat_df.write.parquet(str(tmp_path / "transponder.parquet"))
    with small_tasks(spark):
        stored_df = table_scan(spark, str(tmp_path))
    assert len(stored_df.inputFiles()) > ROWS / (1.5 * TASK_ROWS)
    assert_same_rows(stored_df, flat_df)


def test_single_aircraft_in_one_input_split_is_written_by_multiple_tasks(
    spark, tmp_path
):
    data_dir = write_single_file_dataset(
        make_arrivals_df(spark, session_length=ROWS), tmp_path
    )
    with small_tasks(spark):
        contents_df = create_tables(spark, data_dir)
    assert max(count_rows_per_file(contents_df)) < 1.5 * TASK_ROWS
    assert ("transponder", DAY, ROWS, 1) in to_sorted_rows(contents_df)


def test_single_pass_append_reads_single_aircraft_in_small_splits(spark, tmp_path):
    flat_df = make_arrivals_df(spark, session_length=ROWS)
    table = Table.scratch(spark, layouts.FLAT)
    data_dir = write_single_file_dataset(
        flat_df, tmp_path, row_group_size=TASK_ROWS // 4
    )
    with small_tasks(spark):
        table.append(read_table(spark, data_dir, "transponder"))
    assert max_file_rows(table) < 1.5 * TASK_ROWS
    assert_same_rows(table.read(), flat_df)


@pytest.mark.parametrize(
    "own, used", [(None, "64000"), ("1GB", "64000"), ("2k", "2048")]
)
def test_input_split_size_is_capped_only_during_write(spark, own, used):
    isolated_spark = spark.newSession()
    if own:
        isolated_spark.conf.set(SPLIT_SIZE, own)
    with small_tasks(isolated_spark), tasks.small_partitions(isolated_spark):
        assert isolated_spark.conf.get(SPLIT_SIZE) == used
    assert isolated_spark.conf.get(SPLIT_SIZE, None) == own


def test_duplicates_and_null_keys_round_trip_with_bounded_task_size(spark, tmp_path):
    replicate_expr = F.explode(F.array_repeat(F.lit(0), 10))
    landings_df = (
        make_arrivals_df(spark)
        .filter("gnd = 1")
        .withColumn("copy", replicate_expr)
        .drop("copy")
    )
    flat_df = landings_df.unionByName(
        landings_df.drop("dmg", "hex"), allowMissingColumns=True
    )
    data_dir = write_single_file_dataset(flat_df, tmp_path)
    with small_tasks(spark):
        stored_df = table_scan(spark, data_dir)
    assert max(count_rows_per_file(stored_df)) < 1.5 * TASK_ROWS
    assert stored_df.count() == ROWS
    assert_same_rows(stored_df, flat_df)
