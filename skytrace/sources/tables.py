"""Parquet tables that are partitioned by day, clustered within each day and appended idempotently.

Batch and streaming jobs append to the same tables. Spark's streaming file sink cannot share a
directory, since its metadata log hides other writers' files. Instead, each append is a *load* with
its own sub-partition, ``<day>/load_id=<id>/``, and rewriting a load replaces only that load. A
retried micro-batch therefore creates no duplicates.

Loads can later be merged, corrected or replaced. A superseded load is never deleted: it is moved
to ``_retired`` in the table directory, which readers ignore, until its owner cleans it up.
"""

import datetime
import uuid
from collections.abc import Callable, Collection, Iterable, Iterator, Mapping
from dataclasses import dataclass, field
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from skytrace import schemas
from skytrace.functions.times import utc_day
from skytrace.scratch import new_scratch_path
from skytrace.sources import catalog, files
from skytrace.sources.moves import RenameLog
from skytrace.tasks import small_partitions, repartition_by_row_count

LOAD_ID = "load_id"
# Lineage column in rewritten files: the load that originally ingested each row.
FIRST_LOAD_ID = "first_load_id"
ROW_VERSION = "row_version"
CLUSTER_BUCKETS = 64
DEFAULT_LABELS = {"purpose": "flight-tracking"}

_NAME_FILE = "_table_name"
_EPOCH = datetime.date(1970, 1, 1).toordinal()


@dataclass(frozen=True)
class TableLayout:
    """A table's schema and physical layout.

    ``day`` names the date partition column; with ``day_of`` it is the UTC date of that timestamp
    column and not part of ``schema``. Only ``appendable`` tables have loads. A table with a
    ``key`` supports upserts: rows are appended with a ``ROW_VERSION``, and reads return the highest
    version per key. With ``totals``, a key's rows are instead partial aggregates, merged on read.
    Missing ``optional`` columns are written as null.
    """

    description: str
    schema: StructType
    day: str | None = None
    day_of: str | None = None
    cluster_by: tuple[str, ...] = ()
    key: tuple[str, ...] = ()
    totals: Mapping[str, Callable[[str], Column]] = field(default_factory=dict)
    optional: tuple[str, ...] = ()
    appendable: bool = True

    @property
    def partitions(self) -> list[str]:
        return ([self.day] if self.day else []) + ([LOAD_ID] if self.appendable else [])

    @property
    def stored_schema(self) -> StructType:
        """The data columns, followed by the partition columns."""
        data_types = {
            column.name: column.dataType
            for column in self.schema
            if column.name != self.day
        }
        if self.key and not self.totals:
            data_types[ROW_VERSION] = schemas.LONG
        partition_types = {
            n: schemas.STRING if n == LOAD_ID else schemas.DATE for n in self.partitions
        }
        return schemas.build_schema(**data_types, **partition_types)


class LoadPartition(NamedTuple):
    """One day partition of a load. ``day`` is formatted as in the directory name."""

    day: str
    load_id: str


@dataclass(frozen=True)
class Table:
    """A table at ``path``. With a catalog ``name``, writes also keep the catalog up to date."""

    spark: SparkSession
    path: str
    layout: TableLayout
    name: str | None = None

    @classmethod
    def open(cls, spark: SparkSession, path: str, layout: TableLayout) -> "Table":
        """Open the table at ``path``, creating an empty one if it does not exist.

        If it was registered under a name found in this session's catalog, it keeps that name.
        """
        files.make_dirs(spark, path)
        name = None
        if files.exists(spark, f"{path}/{_NAME_FILE}"):
            registered_name = files.read_text(spark, f"{path}/{_NAME_FILE}")
            location = catalog.get_table_location(spark, registered_name)
            if location and files.qualify_path(spark, location) == files.qualify_path(
                spark, path
            ):
                name = registered_name
                catalog.sync_partitions(spark, name)
        table = cls(spark, path, layout, name)
        table.recover()
        return table

    @classmethod
    def named(
        cls,
        spark: SparkSession,
        namespace: str,
        name: str,
        layout: TableLayout,
        path: str | None = None,
        labels: Mapping[str, str] | None = None,
    ) -> "Table":
        """Get or create a catalog table by name, registering any missing partitions.

        An existing table keeps its schema, description and labels. A new one is created at
        ``path``, or by default under its namespace's location.
        """
        full_name = catalog.identifier(namespace, name)
        namespace_uri = spark.catalog.getDatabase(
            catalog.identifier(namespace)
        ).locationUri
        location = (
            catalog.get_table_location(spark, full_name)
            or path
            or f"{namespace_uri}/{name}"
        )
        files.make_dirs(spark, location)
        catalog.create_table(
            spark,
            full_name,
            location,
            schema=layout.stored_schema,
            partitions=layout.partitions,
            description=layout.description,
            labels=labels or DEFAULT_LABELS,
        )
        if spark.table(full_name).columns != layout.stored_schema.names:
            raise ValueError(
                f"{full_name} is not laid out as a table of: {layout.description}"
            )
        table = cls(spark, location, layout, full_name)
        table._record_name()
        table.recover()
        return table

    @classmethod
    def scratch(cls, spark: SparkSession, layout: TableLayout) -> "Table":
        """Create an empty table in the shared scratch directory."""
        return cls.open(spark, new_scratch_path(spark, "table"), layout)

    @property
    def reports(self) -> str:
        """The sibling directory where jobs report the data they excluded from the table."""
        return f"{self.path.rstrip('/')}_reports"

    def scan(self) -> DataFrame:
        """Return every stored row, including the partition columns."""
        if self.name:
            self.spark.catalog.refreshTable(self.name)
            return self.spark.table(self.name)
        return self.spark.read.schema(self.layout.stored_schema).parquet(self.path)

    def scan_days(self, days: Collection[int | None]) -> DataFrame:
        """Return the stored rows for the given epoch days (see :func:`collect_epoch_days`).

        No other partition is read or even listed, so the cost does not grow with table history.
        """
        day_paths = map(self._day_folder, format_epoch_days(days))
        existing_paths = [path for path in day_paths if files.exists(self.spark, path)]
        return self._scan_folders(existing_paths, self.layout.stored_schema)

    def scan_loads(self, loads: Iterable[LoadPartition]) -> DataFrame:
        """Return the stored rows of exactly these loads, each with its ``FIRST_LOAD_ID``."""
        schema = schemas.build_schema(
            schemas.build_string_schema(FIRST_LOAD_ID), self.layout.stored_schema
        )
        df = self._scan_folders(map(self._load_folder, loads), schema)
        return df.withColumn(FIRST_LOAD_ID, F.coalesce(FIRST_LOAD_ID, LOAD_ID))

    def read(self) -> DataFrame:
        """Return the current rows in the declared schema."""
        return self._current(self.scan())

    def read_day(self, day: datetime.date) -> DataFrame:
        """Return the current rows for one day, without listing other partitions."""
        return self._current(self.scan_days([day.toordinal() - _EPOCH]))

    def days(self) -> list[str]:
        """List the day partition values, formatted as in their directory names."""
        return self._partition_values(self.path)

    def loads(self, days: Iterable[str]) -> list[LoadPartition]:
        """List the load partitions that currently exist for the given days."""
        return [
            LoadPartition(d, load_id)
            for d in days
            for load_id in self._partition_values(self._day_folder(d))
        ]

    def append(
        self, df: DataFrame, load_id: str | None = None, in_ranges: bool = False
    ) -> None:
        """Append ``df`` as one load. Reusing a ``load_id`` replaces the earlier attempt.

        Day partitions of that attempt that have since been merged or retired are skipped.
        ``in_ranges`` uses range partitioning, which suits large loads that are cheap to re-read: the
        rows are counted and sampled first, so that sort tasks are balanced despite input skew.
        """
        if not self.layout.appendable:
            raise ValueError(f"the table at {self.path} is rewritten, not appended to")
        self.recover()
        load_id = load_id or _new_load_id()
        day_col = self.layout.day
        df = self._stored_form(df.withColumn(LOAD_ID, F.lit(load_id)))
        if retired_days := self._partition_values(self._retired_folder(load_id)):
            df = df.filter(~format_day_partition(day_col).isin(retired_days))
        written_dirs = self._write_load(
            self._in_ranges(df) if in_ranges else self._in_buckets(df)
        )
        if self.name:
            catalog.add_partitions(self.spark, self.name, self.path, written_dirs)

    def replace_days(self, df: DataFrame) -> None:
        """Overwrite only the day partitions present in ``df``."""
        self._exchange(df, self._in_buckets, keep_others=True)

    def overwrite(self, df: DataFrame, in_ranges: bool = False) -> None:
        """Overwrite the whole table with ``df``, which must not read from this table.

        ``in_ranges`` gives the tightest clustering, but counts and samples the rows first.
        """
        self._check_replaceable_by(df)
        self._exchange(
            df, self._in_ranges if in_ranges else self._in_buckets, keep_others=False
        )

    def replace_loads(
        self, loads: Collection[LoadPartition], df: DataFrame, prefix: str
    ) -> None:
        """Replace ``loads`` with a single new load of ``df``, which may read from them.

        ``df`` must include ``FIRST_LOAD_ID``, and the new load ID starts with ``prefix``. The data
        is staged first, and concurrently appended loads are not affected.
        """
        load_id = f"{prefix}-{uuid.uuid4().hex}"
        staging = Table(self.spark, f"{self.path}/_staged/{load_id}", self.layout)
        df = df.withColumn(LOAD_ID, F.lit(load_id))
        self._write(
            self._in_ranges(df, FIRST_LOAD_ID, census=self.scan_loads(loads)),
            staging.path,
        )
        new_loads = staging.loads(staging.days())
        self.retire(
            loads,
            [
                (staging._load_folder(load), self._load_folder(load))
                for load in new_loads
            ],
        )

    def retire(
        self,
        loads: Iterable[LoadPartition],
        publish_moves: Iterable[tuple[str, str]] = (),
    ) -> None:
        """Move ``loads`` to ``_retired`` and publish their replacements in the same commit."""
        retire_moves = [
            (
                self._load_folder(load),
                f"{self._retired_folder(load.load_id)}/day={load.day}",
            )
            for load in loads
        ]
        self._move_log.commit([*retire_moves, *publish_moves])
        self.recover()

    def recover(self) -> None:
        """Apply pending renames to complete an interrupted load replacement."""
        if self._move_log.carry_out() and self.name:
            catalog.sync_partitions(self.spark, self.name)

    @property
    def _move_log(self) -> RenameLog:
        return RenameLog(self.spark, f"{self.path}/_moves")

    def _day_folder(self, day: str) -> str:
        return f"{self.path}/{self.layout.day}={day}"

    def _load_folder(self, load: LoadPartition) -> str:
        return f"{self._day_folder(load.day)}/{LOAD_ID}={load.load_id}"

    def _retired_folder(self, load_id: str) -> str:
        return f"{self.path}/_retired/{load_id}"

    def _partition_values(self, path: str) -> list[str]:
        names = files.list_visible_entries(self.spark, path)
        return sorted(name.partition("=")[2] for name in names if "=" in name)

    def _record_name(self) -> None:
        files.write_text(self.spark, f"{self.path}/{_NAME_FILE}", self.name)

    def _scan_folders(self, paths: Iterable[str], schema: StructType) -> DataFrame:
        return (
            self.spark.read.schema(schema).option("basePath", self.path).parquet(*paths)
        )

    def _current(self, df: DataFrame) -> DataFrame:
        key_cols = self.layout.key
        columns = self.layout.schema.names
        aggregations = self.layout.totals
        if aggregations:
            df = df.groupBy(*key_cols).agg(
                *(agg_fn(n).alias(n) for n, agg_fn in aggregations.items())
            )
        elif key_cols:
            values = F.struct(*(name for name in columns if name not in key_cols))
            latest_df = df.groupBy(*key_cols).agg(
                F.max_by(values, ROW_VERSION).alias("current")
            )
            df = latest_df.select(*key_cols, "current.*")
        return df.select(*columns)

    def _check_replaceable_by(self, df: DataFrame) -> None:
        """Prevent data loss from a wrong path: refuse to overwrite unrelated files or the input."""
        entries = files.list_visible_entries(self.spark, self.path)
        expected_prefix = (
            f"{self.layout.partitions[0]}=" if self.layout.partitions else "part-"
        )
        if any(not name.startswith(expected_prefix) for name in entries):
            raise ValueError(f"{self.path} holds files that are not this table's")
        if entries and not set(df.inputFiles()).isdisjoint(self.scan().inputFiles()):
            raise ValueError(
                f"{self.path} cannot be replaced by rows that are read from it"
            )

    def _write(
        self, clustered_df: DataFrame, path: str, mode: str | None = None
    ) -> None:
        with small_partitions(clustered_df.sparkSession):
            clustered_df.write.parquet(
                path, mode=mode, partitionBy=self.layout.partitions
            )

    def _write_load(self, clustered_df: DataFrame) -> list[str]:
        """Stage a load, move its partition directories into place and return their relative paths.

        Directories from an earlier attempt are retired. A retry recovers from any interruption.
        """
        attempt_id = uuid.uuid4().hex
        partition_cols = self.layout.partitions
        staging_dir = files.TemporaryDir(
            self.spark, f"{self.path}/_staged/{attempt_id}"
        )
        self._write(clustered_df, staging_dir.path, mode="append")
        written_dirs = files.list_entries_at_depth(
            self.spark, staging_dir.path, len(partition_cols)
        )
        retired_path = self._retired_folder(f"before-{attempt_id}")
        for partition_dir in written_dirs:
            target = f"{self.path}/{partition_dir}"
            if files.exists(self.spark, target):
                files.move(self.spark, target, f"{retired_path}/{partition_dir}")
            files.move(self.spark, f"{staging_dir.path}/{partition_dir}", target)
        staging_dir.remove()
        return written_dirs

    def _exchange(
        self,
        df: DataFrame,
        cluster_fn: Callable[[DataFrame], DataFrame],
        keep_others: bool,
    ) -> None:
        """Write ``df`` to a staging directory, then swap it in for the existing data."""
        self.recover()
        load_id = _new_load_id()
        staging_path = f"{self.path}/_staged/{load_id}"
        retired_path = self._retired_folder(f"before-{load_id}")
        initial_load_cols = {
            LOAD_ID: F.lit(load_id),
            ROW_VERSION: F.lit(-1).cast("long"),
        }
        self._write(cluster_fn(df.withColumns(initial_load_cols)), staging_path)

        staged, existing = (
            files.list_visible_entries(self.spark, path)
            for path in (staging_path, self.path)
        )
        replaced = [name for name in existing if name in staged or not keep_others]
        retire_moves = [
            (f"{self.path}/{name}", f"{retired_path}/{name}") for name in replaced
        ]
        self._move_log.commit(
            [
                *retire_moves,
                *((f"{staging_path}/{n}", f"{self.path}/{n}") for n in staged),
            ]
        )
        self.recover()

    def _stored_form(self, df: DataFrame, *extra_cols: str) -> DataFrame:
        layout = self.layout
        for name in set(layout.optional).difference(df.columns):
            df = df.withColumn(name, F.lit(None).cast(layout.schema[name].dataType))
        if layout.day_of:
            df = df.withColumn(layout.day, utc_day(layout.day_of))
        return df.select(*layout.stored_schema.names, *extra_cols)

    def _in_buckets(self, df: DataFrame) -> DataFrame:
        """Hash-bucket each day's rows by aircraft and sort them, in a single pass over the input.

        Adaptive query execution coalesces small buckets and splits large ones, so the file count
        scales with the data volume.
        """
        partition_cols = self.layout.partitions
        cluster_by = self.layout.cluster_by
        df = self._stored_form(df)
        if not cluster_by:
            return df.hint("rebalance", *partition_cols)
        bucket = F.pmod(F.xxhash64(cluster_by[0]), F.lit(CLUSTER_BUCKETS))
        bucketed_df = df.withColumn("bucket", bucket).hint(
            "rebalance", *partition_cols, "bucket"
        )
        return bucketed_df.drop("bucket").sortWithinPartitions(
            *partition_cols, *cluster_by
        )

    def _in_ranges(
        self, df: DataFrame, *extra_cols: str, census: DataFrame | None = None
    ) -> DataFrame:
        """Range-partition evenly in clustering order, so each file covers few days and aircraft.

        The input partition ID breaks ties, so even duplicates of one row are spread across tasks.
        If given, ``census`` is counted instead of ``df``: it has a similar size but is cheaper to read.
        """
        sort_cols = [*self.layout.partitions, *self.layout.cluster_by]
        tagged_df = self._stored_form(df, *extra_cols).withColumn(
            "part", F.spark_partition_id()
        )
        record_count = self._record_count(df if census is None else census)
        partitioned_df = repartition_by_row_count(
            tagged_df, record_count, *sort_cols, "part", in_ranges=True
        )
        return partitioned_df.drop("part").sortWithinPartitions(*sort_cols)

    def _record_count(self, df: DataFrame) -> int:
        """Count the rows plus the records nested in their array columns."""
        array_cols = [
            f.name for f in self.layout.schema if isinstance(f.dataType, ArrayType)
        ]
        records_per_row = sum(
            (F.coalesce(F.array_size(name), F.lit(0)) for name in array_cols), F.lit(1)
        )
        return df.agg(F.sum(records_per_row)).first()[0] or 0


def collect_epoch_days(df: DataFrame, *date_cols: Column | str) -> set[int | None]:
    """Collect the distinct dates in ``date_cols`` as days since the Unix epoch."""
    days_df = df.select(
        F.explode(F.array(*map(F.unix_date, date_cols))).alias("day")
    ).distinct()
    return {row.day for row in days_df.collect()}


def format_day_partition(day_col: str) -> Column:
    """Format a day partition column as it appears in directory names."""
    return F.coalesce(F.col(day_col).cast("string"), F.lit(catalog.NULL_PARTITION))


def format_epoch_days(days: Collection[int | None]) -> Iterator[str]:
    """Format epoch days (see :func:`collect_epoch_days`) as they appear in directory names."""
    for day in days:
        if day is None:
            yield catalog.NULL_PARTITION
        elif 1 <= _EPOCH + day <= datetime.date.max.toordinal():
            yield datetime.date.fromordinal(_EPOCH + day).isoformat()


def _new_load_id() -> str:
    return f"batch-{uuid.uuid4().hex}"
