"""Connected components by randomised contraction.

Each node merges into the node with the lowest hash among itself and its neighbours. With a new hash
seed per iteration, the graph is expected to shrink by a constant factor regardless of its shape, so
long paths take O(log n) iterations (Bögeholz, Brand and Todor, "In-database connected component
analysis", 2020). Each iteration is an aggregation and two equi-joins. Adjacency lists are never
collected, and the joins are salted to handle skew from high-degree nodes and giant components.
"""

import itertools
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skytrace.operators.rows import HOT_KEY_ROWS, join_skewed
from skytrace.scratch import materialize, replace_materialized


def connected_components(edges: DataFrame, hot_rows: int = HOT_KEY_ROWS) -> DataFrame:
    """Label each ``node`` of the undirected ``edges`` (``a``, ``b``) with its ``component``.

    A component is identified by one of its nodes, chosen deterministically for the same edges. A
    self-loop only adds its node to the graph. Nodes may be of any orderable type. ``hot_rows`` is
    the row count at which a join key is salted; it does not affect the result.
    """
    mappings = []
    edges = materialize(edges.select("a", "b"))
    may_be_skewed = edges.count() >= hot_rows
    join = partial(join_skewed, hot_rows=hot_rows) if may_be_skewed else DataFrame.join
    for seed in itertools.count():
        mapping = materialize(_find_min_neighbours(edges, seed))
        mappings.append(mapping)
        edges = replace_materialized(edges, _contract_edges(edges, mapping, join))
        if edges.isEmpty():
            break

    labels = mappings.pop()
    for mapping in reversed(mappings):
        final_labels = labels.toDF("component", "final")
        labels = join(mapping, final_labels, "component", "left").select(
            "node", F.coalesce("final", "component").alias("component")
        )
    return labels


def _find_min_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    endpoints = F.array("a", "b")
    a_if_lower = F.when(
        F.xxhash64(F.lit(seed), "a") < F.xxhash64(F.lit(seed), "b"), F.col("a")
    )
    candidates = edges.select(
        F.explode(endpoints).alias("node"),
        a_if_lower.otherwise(F.col("b")).alias("offer"),
    )
    representative = F.min_by("offer", F.xxhash64(F.lit(seed), "offer"))
    return candidates.groupBy("node").agg(representative.alias("component"))


def _contract_edges(
    edges: DataFrame, mapping: DataFrame, join: Callable[..., DataFrame]
) -> DataFrame:
    relabelled = join(
        join(edges, mapping.toDF("a", "new_a"), "a"), mapping.toDF("b", "new_b"), "b"
    )
    non_loop_edges = relabelled.filter(F.col("new_a") != F.col("new_b"))
    return non_loop_edges.select(
        F.least("new_a", "new_b").alias("a"), F.greatest("new_a", "new_b").alias("b")
    ).distinct()
