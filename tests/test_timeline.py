"""Tests for window calculations that split hot keys across partitions."""

import statistics
from random import Random

import pytest
from pyspark.sql import functions as F

from skytrace.operators import timeline
from skytrace.operators.medians import exact_medians
from skytrace.operators.timeline import Timeline
from tests.comparison import assert_same_rows

PRECEDING_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
CURRENT_AND_FOLLOWING_FRAME = "ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING"
FOLLOWING_FRAME = "ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING"
REFERENCE_WINDOWS = {
    timeline.latest: ("last(value, true)", ""),
    timeline.previous: ("last(value, true)", PRECEDING_FRAME),
    timeline.upcoming: ("first(value, true)", CURRENT_AND_FOLLOWING_FRAME),
    timeline.following: ("first(value, true)", FOLLOWING_FRAME),
    timeline.running_sum: ("sum(value)", ""),
    timeline.remaining_sum: ("sum(value)", CURRENT_AND_FOLLOWING_FRAME),
    timeline.greatest_so_far: ("max(value)", ""),
    timeline.greatest_before: ("max(value)", PRECEDING_FRAME),
    timeline.greatest_from_here: ("max(value)", CURRENT_AND_FOLLOWING_FRAME),
}


def max_partition_rows(df) -> int:
    return df.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]


@pytest.fixture
def partitions_stay_apart(spark):
    """Disable AQE partition coalescing so that small test partitions can be measured."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


@pytest.mark.usefixtures("small_series_are_hot")
def test_window_functions_match_native_spark_windows(spark):
    rng = Random(3)
    keys = ["hot"] * 30 + [None] * 20 + [f"rare-{n}" for n in range(50)]
    data = [
        (rng.choice(keys), seconds, rng.randint(-9, 9) if rng.random() < 0.15 else None)
        for seconds in rng.sample(range(-20_000, 20_000), 600)
    ]
    df = spark.createDataFrame(data, "key string, seconds long, value long")
    df = df.withColumn("time", F.timestamp_seconds("seconds"))
    series = Timeline.of(df, ["key"], ["time"])
    assert not series.hot.isEmpty() and not series.ordinary.isEmpty()

    annotated = series.annotate(
        **{func.__name__: func(F.col("value")) for func in REFERENCE_WINDOWS}
    )
    expected_df = df.selectExpr(
        "*",
        *(
            f"{sql_expr} OVER (PARTITION BY key ORDER BY time {frame}) AS {func.__name__}"
            for func, (sql_expr, frame) in REFERENCE_WINDOWS.items()
        ),
    )
    assert_same_rows(annotated.rows, expected_df)


def test_unskewed_series_require_one_shuffle(spark):
    df = spark.range(100_000).selectExpr(
        "id % 1000 AS key", "timestamp_seconds(id) AS time"
    )
    series = Timeline.of(df, ["key"], ["time"])
    totals_df = series.merged().annotate(n=timeline.running_sum(F.col("copies"))).rows
    plan = (
        totals_df.groupBy("key")
        .max("n")
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert series.hot is None
    assert plan.count("Exchange") == 1


@pytest.mark.usefixtures("partitions_stay_apart")
@pytest.mark.parametrize("time", ["timestamp_seconds(id)", "timestamp_seconds(0)"])
def test_hot_key_is_split_across_partitions_with_distinct_or_duplicate_rows(
    spark, time
):
    row_count = 1_000_000
    df = spark.range(row_count).selectExpr("'only' AS key", f"{time} AS time")
    series = Timeline.of(df, ["key"], ["time"]).merged()
    numbered_df = (
        series.annotate(last=timeline.running_sum(F.col("copies"))).repeated().rows
    )
    row_numbers_df = numbered_df.select(
        (F.col("last") - F.col("copy_no")).alias("n")
    ).filter("n > 0")
    assert tuple(row_numbers_df.agg(F.count_distinct("n"), F.max("n")).first()) == (
        row_count,
        row_count,
    )
    assert max_partition_rows(row_numbers_df) < row_count / 3


@pytest.mark.usefixtures("small_series_are_hot")
def test_exact_medians(spark):
    rng = Random(4)
    sizes = (1, 2, 3, 200, 201)
    groups = {size: [rng.randint(-40, 40) * 0.5 for _ in range(size)] for size in sizes}
    data = [(key, value) for key, values in groups.items() for value in (*values, None)]
    medians_df = exact_medians(
        spark.createDataFrame(data, "key int, x double"), ["key"], "x"
    )
    assert dict(medians_df.collect()) == {
        key: statistics.median(v) for key, v in groups.items()
    }
