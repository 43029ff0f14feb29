"""Tests that skewed joins match regular joins and spread hot keys across tasks."""

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skytrace.operators.components import connected_components
from skytrace.operators.rows import join_skewed
from tests.comparison import assert_same_rows


@pytest.fixture
def rows(spark) -> DataFrame:
    key_expr = "CASE WHEN id % 10 < 7 THEN 5 WHEN id % 10 > 7 THEN id END"
    return spark.range(3000).selectExpr("id", f"{key_expr} AS key")


@pytest.fixture
def lookup(spark) -> DataFrame:
    return spark.range(4000).selectExpr("id div 2 AS key", "id AS label").hint("merge")


@pytest.fixture
def fixed_tasks(spark):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    yield
    spark.conf.set("spark.sql.adaptive.enabled", "true")


@pytest.mark.parametrize("how", ["inner", "left"])
def test_matches_regular_join_for_null_duplicate_and_unmatched_keys(rows, lookup, how):
    assert_same_rows(
        join_skewed(rows, lookup, "key", how, 100), rows.join(lookup, "key", how)
    )


def test_hot_key_is_spread_across_partitions(rows, lookup, fixed_tasks):
    def get_max_partition_fraction(skew_threshold: int) -> float:
        joined_df = join_skewed(rows, lookup, "key", hot_rows=skew_threshold)
        partition_ids = joined_df.select(
            F.spark_partition_id().alias("task")
        ).toPandas()
        return partition_ids.task.value_counts(normalize=True).max()

    assert (
        get_max_partition_fraction(skew_threshold=100)
        < 0.5
        < 0.8
        < get_max_partition_fraction(skew_threshold=10_000)
    )


def test_salting_high_degree_vertex_preserves_components(spark):
    edges_df = spark.range(1, 120).selectExpr("if(id < 100, 0, -id) AS a", "id AS b")
    salted_df = connected_components(edges_df, hot_rows=5)
    assert_same_rows(salted_df, connected_components(edges_df))
    assert salted_df.select("component").distinct().count() == 21
