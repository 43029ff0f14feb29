"""Tests for table storage, the catalog and the scratch directory."""

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from skytrace import scratch
from skytrace.plans.warehouse import generate_namespace_name
from skytrace.sources import layouts
from skytrace.sources.tables import ROW_VERSION, Table, collect_epoch_days
from skytrace.sources.warehouse import Warehouse
from tests.builders import DAY, make_flat_df, make_flat_row, frame
from tests.comparison import assert_same_rows, to_sorted_rows


@pytest.fixture
def rows(spark):
    """Return two days of rows for several aircraft, plus one row with a null date."""
    dated_rows = [make_flat_row(n * 1000, hex=f"A0000{n * 7 % 10}") for n in range(80)]
    return make_flat_df(spark, [*dated_rows, make_flat_row(dmg=None)])


@pytest.fixture(params=["by path", "by name"])
def table(request, spark, tmp_path):
    if request.param == "by name":
        return Warehouse.create(
            spark, generate_namespace_name(), str(tmp_path)
        ).transponder
    return Table.open(spark, str(tmp_path / "flat"), layouts.FLAT)


def test_new_table_is_empty_with_declared_schema(table):
    assert table.read().isEmpty()
    assert table.read().dtypes == [
        (f.name, f.dataType.simpleString()) for f in table.layout.schema
    ]


def test_rows_are_partitioned_by_day_and_sorted_by_aircraft(table, rows):
    table.append(rows)
    assert_same_rows(table.read(), rows)
    assert {"dmg=2020-12-02", "dmg=2020-12-03"} < {
        p.name for p in Path(table.path).iterdir()
    }
    for file in Path(table.path).rglob("*.parquet"):
        addresses = pq.ParquetFile(file).read()["hex"].to_pylist()
        assert addresses == sorted(addresses)


def test_append_is_idempotent_per_load_id(table, rows):
    table.append(rows)
    for _ in range(2):
        table.append(rows, load_id="retried")
    assert table.read().count() == 2 * rows.count()


def test_retried_load_archives_previous_attempt(table, rows, tmp_path):
    table.append(rows, load_id="retried")
    first_attempt_files = {file.name for file in tmp_path.rglob("*.parquet")}
    updated_df = rows.withColumn("cs", F.lit("second"))
    table.append(updated_df, load_id="retried")
    assert_same_rows(table.read(), updated_df)
    assert {
        file.name for file in tmp_path.glob("*/_retired/**/*.parquet")
    } == first_attempt_files
    assert not list(tmp_path.glob("*/_staged/*"))


def test_overwrite_replaces_all_existing_rows(table, rows):
    table.append(rows)
    single_day_df = rows.filter(F.col("dmg") == DAY)
    for _ in range(2):
        table.overwrite(single_day_df)
    assert_same_rows(table.read(), single_day_df)


def test_overwrite_rejects_unrelated_files_and_input_from_same_table(table, rows):
    table.append(rows)
    with pytest.raises(ValueError, match="read from"):
        table.overwrite(table.read())
    Path(table.path, "notes.txt").write_text("not part of the table")
    with pytest.raises(ValueError, match="not this table's"):
        table.overwrite(rows)


def test_scan_days_reads_only_requested_partitions(table, rows):
    table.append(rows)
    expected_df = rows.filter(~F.col("dmg").eqNullSafe(DAY))
    for file in Path(table.path, f"dmg={DAY}").rglob("*.parquet"):
        file.write_bytes(b"unreadable on purpose")
    assert_same_rows(
        table.scan_days(collect_epoch_days(expected_df, "dmg")).select(*rows.columns),
        expected_df,
    )


def test_keyed_table_returns_highest_version_per_key(spark):
    table = Table.scratch(spark, layouts.LIVE_AIRCRAFT)
    upserts = {
        2: [dict(hex="A", cs="new")],
        1: [dict(hex="A", alt=1), dict(hex="B", alt=2)],
    }
    for version, records in upserts.items():
        updates_df = frame(spark, table.layout.schema, records)
        table.append(updates_df.withColumn(ROW_VERSION, F.lit(version).cast("long")))
    current_df = table.read().select("hex", "cs", "alt")
    assert to_sorted_rows(current_df) == [("A", "new", None), ("B", None, 2)]


def test_warehouse_sets_table_metadata_and_registers_existing_data(
    spark, tmp_path, rows
):
    Table.open(spark, str(tmp_path / "transponder"), layouts.FLAT).append(rows)
    namespace = generate_namespace_name()
    for _ in range(2):
        Warehouse.create(spark, namespace, str(tmp_path), {"team": "ops 'n' data"})
    table_name = f"{namespace}.transponder"
    assert spark.table(table_name).count() == rows.count()
    assert spark.catalog.getTable(table_name).description == layouts.FLAT.description
    assert (
        spark.table(table_name).schema["alt"].metadata["comment"]
        == "Pressure altitude in feet"
    )
    assert (
        dict(spark.sql(f"SHOW TBLPROPERTIES {table_name}").collect())["team"]
        == "ops 'n' data"
    )


def test_sql_returns_rows_appended_after_first_read(spark, tmp_path, rows):
    table = Warehouse.create(
        spark, generate_namespace_name(), str(tmp_path)
    ).transponder
    for num_loads in (1, 2):
        table.append(rows)
        assert (
            spark.sql(f"SELECT count(*) FROM {table.name}").first()[0]
            == num_loads * rows.count()
        )


def test_opening_table_by_name_registers_data_written_outside_catalog(
    spark, tmp_path, rows
):
    namespace = generate_namespace_name()
    catalog_table = Warehouse.create(
        spark, namespace, str(tmp_path / "a house")
    ).transponder
    Table(spark, catalog_table.path, layouts.FLAT).append(rows)
    Table.named(spark, namespace, "transponder", layouts.FLAT).append(rows.limit(0))
    assert spark.table(f"{namespace}.transponder").count() == rows.count()
    with pytest.raises(ValueError, match="not laid out"):
        Table.named(spark, namespace, "transponder", layouts.NESTED)


def test_append_evaluates_input_once(spark, table, rows):
    call_count = spark.sparkContext.accumulator(0)

    @F.udf("string")
    def count_calls(address):
        call_count.add(1)
        return address

    table.append(rows.withColumn("hex", count_calls("hex")))
    assert call_count.value == rows.count()


def test_replace_materialized_deletes_only_scratch_files(spark, small_dir):
    source_df = spark.read.parquet(f"{small_dir}/aircraft_types.parquet")
    materialized_df = scratch.replace_materialized(source_df, source_df.limit(5))
    scratch_files = [Path(urlparse(file).path) for file in materialized_df.inputFiles()]
    assert (
        scratch.replace_materialized(materialized_df, materialized_df.limit(2)).count()
        == 2
    )
    assert (
        source_df.count() > 5
        and scratch_files
        and not any(map(Path.exists, scratch_files))
    )


def fake_session(master: str, conf: dict):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    return SimpleNamespace(conf=conf, sparkContext=context)


def test_cluster_requires_configured_scratch_dir():
    configured_session = fake_session(
        "yarn", {scratch.SCRATCH_DIR_SETTING: "hdfs:///shared/"}
    )
    assert scratch.new_scratch_path(configured_session, "step").startswith(
        "hdfs:///shared/skytrace/step-"
    )
    assert Path(scratch.get_scratch_dir(fake_session("local[2]", {}))).is_dir()
    for master in ("yarn", "local-cluster[2,1,1024]"):
        with pytest.raises(RuntimeError, match=scratch.SCRATCH_DIR_SETTING):
            scratch.get_scratch_dir(fake_session(master, {}))
