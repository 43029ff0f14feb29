"""Skew-tolerant window functions over ordered series.

``Window.partitionBy(aircraft)`` sorts all rows of an aircraft in one task. That is the cheapest
plan for nearly every series, but one parked transponder or placeholder session ID can account for
a third of a table. A :class:`Timeline` therefore counts rows per series and uses two strategies:

* *Ordinary* series, which are small relative to an average task, are shuffled once by key. All
  later aggregations and windows reuse that partitioning, which is sized by row count.
* *Hot* series are pre-aggregated before any shuffle to collapse duplicates, then split into time
  slices. Each slice is reduced to one summary row, so the number of summaries depends on the time
  range, not the data volume. A window over them gives each slice a seed row with the aggregate
  state from the other slices. With its seed sorted first, each slice is evaluated independently.

Both strategies give exactly the same result as a window over the whole series.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from skytrace.functions.times import floor_time
from skytrace.operators.rows import repeat_rows, shuffle_partitions
from skytrace.tasks import repartition_by_row_count, get_target_task_rows

SLICE_S = 600
# A series is hot if it exceeds both this fraction of an average task's rows and the minimum below.
HOT_SHARE = 0.25
MIN_HOT_ROWS_SETTING = "spark.skytrace.timeline.minHotRows"
MIN_HOT_ROWS = 20_000
# A series above the target task size is also hot if it has over 1 / _MAX_OVERSIZED of all rows.
_MAX_OVERSIZED = 1024

_SLICE_COLUMN = "time_slice"
_SEED_COLUMN = "is_seed"


def _last_non_null(value: Column | str) -> Column:
    return F.last(value, ignorenulls=True)


@dataclass(frozen=True)
class RunningAggregate:
    """A cumulative aggregate from the start of a series, or from its end if ``backward``.

    The window frame includes the current row if ``inclusive``, and rows tied with it if ``peers``.
    """

    value: Column
    fold: Callable[[Column | str], Column] = _last_non_null
    inclusive: bool = True
    peers: bool = False
    backward: bool = False

    def over(self, name: str, window: WindowSpec) -> Column:
        frame_between = window.rangeBetween if self.peers else window.rowsBetween
        return self.fold(name).over(
            frame_between(Window.unboundedPreceding, 0 if self.inclusive else -1)
        )

    def summary(self, name: str, sort_key: Column) -> Column:
        """Return an expression that aggregates a whole slice without requiring sorted input."""
        if self.fold is not _last_non_null:
            return self.fold(name)
        last_by = F.min_by if self.backward else F.max_by
        return last_by(name, F.when(F.isnotnull(name), sort_key))

    def direction(self, name: str) -> Column:
        return F.desc(name) if self.backward else F.asc(name)


def latest(value: Column) -> RunningAggregate:
    """Return the last non-null value up to and including the current row (forward fill)."""
    return RunningAggregate(value)


def previous(value: Column) -> RunningAggregate:
    """Return the last non-null value before the current row."""
    return RunningAggregate(value, inclusive=False)


def upcoming(value: Column) -> RunningAggregate:
    """Return the first non-null value at or after the current row (backward fill)."""
    return RunningAggregate(value, backward=True)


def following(value: Column) -> RunningAggregate:
    """Return the first non-null value after the current row."""
    return RunningAggregate(value, inclusive=False, backward=True)


def running_sum(value: Column) -> RunningAggregate:
    """Return the cumulative sum up to and including the current row."""
    return RunningAggregate(value, F.sum)


def remaining_sum(value: Column) -> RunningAggregate:
    """Return the sum from the current row to the end of the series."""
    return RunningAggregate(value, F.sum, backward=True)


def greatest_so_far(value: Column) -> RunningAggregate:
    """Return the running maximum, including the current row and all rows tied with it."""
    return RunningAggregate(value, F.max, peers=True)


def greatest_before(value: Column) -> RunningAggregate:
    """Return the maximum value before the current row."""
    return RunningAggregate(value, F.max, inclusive=False)


def greatest_from_here(value: Column) -> RunningAggregate:
    """Return the maximum value from the current row to the end of the series."""
    return RunningAggregate(value, F.max, backward=True)


@dataclass(frozen=True)
class Timeline:
    """Series partitioned by ``keys`` and sorted by ``order``, ascending with nulls first.

    ``order`` should be unique within a series; use :meth:`merged` to deduplicate. ``slicing`` must
    be non-decreasing in that order. It defaults to ten-minute slices of the first order column,
    which must then be a timestamp.
    """

    ordinary: DataFrame
    hot: DataFrame | None
    longest_ordinary: int
    longest_hot: int
    hot_rows: int
    keys: Sequence[str]
    order: Sequence[str]
    slicing: Column | None = None

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        slicing: Column | None = None,
        census: DataFrame | None = None,
    ) -> "Timeline":
        """Build a timeline, running one job to count rows and find a bounded number of hot series.

        If given, ``census`` is counted instead. It holds the keys of a cheaper superset of ``df``.
        """
        spark = df.sparkSession
        min_rows = int(spark.conf.get(MIN_HOT_ROWS_SETTING, str(MIN_HOT_ROWS)))
        max_hot_series = round(shuffle_partitions(spark) / HOT_SHARE)
        key_hash = F.xxhash64(F.struct(*keys))
        count_source = df if census is None else census
        counts = count_source.rollup(key_hash.alias("series")).count()
        candidates = counts.filter(F.isnull("series") | (F.col("count") > min_rows))
        max_candidates = max(max_hot_series, _MAX_OVERSIZED)
        sizes = dict(
            candidates.orderBy(F.desc("count"), "series").head(1 + max_candidates)
        )
        total_rows = sizes.pop(None, 0)
        hot_threshold = max(
            min(total_rows / max_hot_series, get_target_task_rows(spark)),
            total_rows / max_candidates,
        )
        hot_series = [key for key, size in sizes.items() if size > hot_threshold]
        hot_rows = sum(sizes[key] for key in hot_series)

        ordinary = df.filter(~key_hash.isin(hot_series)) if hot_series else df
        return cls(
            ordinary=(
                repartition_by_row_count(ordinary, total_rows - hot_rows, *keys)
                if keys
                else ordinary
            ),
            hot=df.filter(key_hash.isin(hot_series)) if hot_series else None,
            longest_ordinary=max(
                (n for n in sizes.values() if n <= hot_threshold), default=min_rows
            ),
            longest_hot=max(sizes.values(), default=min_rows),
            hot_rows=hot_rows,
            keys=keys,
            order=order,
            slicing=slicing,
        )

    @property
    def rows(self) -> DataFrame:
        return (
            self.ordinary if self.hot is None else self.ordinary.unionByName(self.hot)
        )

    def transform(self, func: Callable[[DataFrame], DataFrame]) -> "Timeline":
        """Apply ``func``, which must preserve the keys and must not combine different series."""
        return self._apply(func, func)

    def transform_long(
        self, func: Callable[[DataFrame], DataFrame], over: int
    ) -> "Timeline":
        """Like :meth:`transform`, but skipped where no series initially exceeded ``over`` rows."""
        return self._apply(
            lambda df: func(df) if self.longest_ordinary > over else df,
            lambda df: func(df) if self.longest_hot > over else df,
        )

    def ordered_by(self, *order: str) -> "Timeline":
        return replace(self, order=order, slicing=None)

    def merged(self, *agg_exprs: Column, by: Sequence[Column | str] = ()) -> "Timeline":
        """Deduplicate on keys, order and ``by``, adding a ``copies`` count and ``agg_exprs``."""
        copies = F.count("*").alias("copies")
        return self.transform(
            lambda df: df.groupBy(*self.keys, *self.order, *by).agg(copies, *agg_exprs)
        )

    def repeated(self) -> "Timeline":
        """Undo :meth:`merged` by repeating each row ``copies`` times, numbered by ``copy_no``."""
        return self._apply(
            lambda df: repeat_rows(df, "copies", spread=False),
            lambda df: repeat_rows(df, "copies", spread=True),
        )

    def annotate(self, **aggregates: RunningAggregate) -> "Timeline":
        """Add or replace one column per running aggregate."""
        values = {name: agg.value for name, agg in aggregates.items()}
        return self._apply(
            lambda df: self._fold(df.withColumns(values), aggregates, self.keys),
            lambda df: self._fold_in_slices(df.withColumns(values), aggregates),
        )

    def _apply(self, ordinary_fn: Callable, hot_fn: Callable) -> "Timeline":
        hot = None if self.hot is None else hot_fn(self.hot)
        return replace(self, ordinary=ordinary_fn(self.ordinary), hot=hot)

    def _fold(
        self,
        df: DataFrame,
        aggregates: dict[str, RunningAggregate],
        partition_cols: Sequence[str],
        *sort_prefix: Column,
    ) -> DataFrame:
        window = Window.partitionBy(*partition_cols)
        return df.withColumns(
            {
                name: agg.over(
                    name, window.orderBy(*sort_prefix, *map(agg.direction, self.order))
                )
                for name, agg in aggregates.items()
            }
        )

    def _fold_in_slices(
        self, df: DataFrame, aggregates: dict[str, RunningAggregate]
    ) -> DataFrame:
        slicing = (
            floor_time(self.order[0], SLICE_S) if self.slicing is None else self.slicing
        )
        sliced = df.withColumns({_SLICE_COLUMN: slicing, _SEED_COLUMN: F.lit(False)})
        seeded = sliced.unionByName(
            self._seeds(sliced, aggregates), allowMissingColumns=True
        )
        slice_keys = [*self.keys, _SLICE_COLUMN]
        windowed = self._fold(
            repartition_by_row_count(seeded, self.hot_rows, *slice_keys),
            aggregates,
            slice_keys,
            F.desc(_SEED_COLUMN),
        )
        return windowed.filter(~F.col(_SEED_COLUMN)).drop(_SEED_COLUMN, _SLICE_COLUMN)

    def _seeds(
        self, sliced: DataFrame, aggregates: dict[str, RunningAggregate]
    ) -> DataFrame:
        sort_key = F.struct(*self.order)
        summaries = sliced.groupBy(*self.keys, _SLICE_COLUMN).agg(
            *(
                agg.summary(name, sort_key).alias(name)
                for name, agg in aggregates.items()
            )
        )
        preceding_slices = Window.partitionBy(*self.keys).rowsBetween(
            Window.unboundedPreceding, -1
        )
        seed_values = {
            name: agg.fold(name).over(
                preceding_slices.orderBy(agg.direction(_SLICE_COLUMN))
            )
            for name, agg in aggregates.items()
        }
        seeds = summaries.withColumns({**seed_values, _SEED_COLUMN: F.lit(True)})
        return seeds.filter(" OR ".join(f"`{name}` IS NOT NULL" for name in aggregates))
