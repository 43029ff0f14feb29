"""Tests for top-k search against brute-force scoring of all pairs."""

import math

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from skytrace.llm import queries
from skytrace.llm.impact_search import ImpactIndex, IndexOptions, top_k
from skytrace.llm.query_sql import NEAREST_EMBEDDINGS_SQL
from tests.comparison import assert_same_rows
from tests.llm.samples import run_sql, with_clashing_columns, write_corpus

LONG_MAX = 2**63 - 1
COMPONENTS = st.one_of(
    st.integers(-3, 3), st.integers(-300, 300), st.integers(-(2**62), 2**62)
)


def brute_force_top_k(query, vectors: dict, query_id: int, k: int) -> list[tuple]:
    scores = {
        vec_id: max(-LONG_MAX, min(LONG_MAX, sum(a * b for a, b in zip(query, vector))))
        for vec_id, vector in vectors.items()
        if vec_id != query_id
    }
    return sorted(scores.items(), key=lambda match: (-match[1], match[0]))[:k]


@settings(max_examples=150, deadline=None, derandomize=True, database=None)
@given(
    st.lists(st.tuples(*[COMPONENTS] * 4), min_size=1, max_size=30), st.integers(1, 4)
)
def test_index_returns_exact_top_k(rows, k):
    index = ImpactIndex(
        np.arange(len(rows)), np.array(rows), IndexOptions(rescore_share=0)
    )
    expected = brute_force_top_k(rows[0], dict(enumerate(rows)), 0, k)
    assert index.search(np.array(rows[0]), k, own_id=0) == expected


def test_postings_prune_most_candidates():
    vectors = np.floor(np.random.default_rng(3).normal(0, 32, (4000, 64))).astype(
        np.int64
    )
    index = ImpactIndex(np.arange(4000), vectors, IndexOptions())
    assert 5 <= len(index.possible_members(vectors[0], 5, np.arange(1, 4000))) <= 200


def test_nearest_embeddings_matches_sql(spark, large_dir):
    neighbors_df = queries.nearest_embeddings(spark, large_dir)
    assert_same_rows(neighbors_df, run_sql(large_dir, NEAREST_EMBEDDINGS_SQL))


def test_skips_invalid_vectors_and_breaks_ties_by_lowest_id(spark, tmp_path):
    rows = [
        (0, [1.0, -0.001]),
        (50, None),
        (100, [math.nan, 1.0]),
        (150, [0.0, 0.0]),
        (-50, []),
    ]
    rows += [(1, [None, 9.0]), (2, [math.inf, 9.0]), (3, [0.5]), (4, [1e9, 0.0, 7.0])]
    rows += [(vec_id, [0.25, 0.0]) for vec_id in range(20, 10, -1)]
    data_dir = write_corpus(tmp_path, embeddings=rows)
    neighbors_df = queries.nearest_embeddings(spark, data_dir)
    assert_same_rows(neighbors_df, run_sql(data_dir, NEAREST_EMBEDDINGS_SQL))
    first_query_rows = sorted(neighbors_df.filter("query_id = 0").collect())
    assert [row.vec_id for row in first_query_rows] == [4, 3, 11, 12, 13]


def test_top_k_handles_multiple_blocks_duplicates_and_extra_columns(spark):
    vectors = dict(
        enumerate(np.random.default_rng(4).integers(-3, 4, (150, 6)).tolist())
    )
    rows = [*vectors.items(), (7, vectors[7]), (8, [9] * 6), (None, [9] * 6)]
    vectors_df = with_clashing_columns(
        spark.createDataFrame(rows, "vec_id long, vector array<int>")
    )
    options = IndexOptions(block_postings=240, query_block_rows=8)
    assert sorted(
        top_k(vectors_df.filter("vec_id < 20"), vectors_df, 3, options).collect()
    ) == [
        (query_id, rank, *match)
        for query_id in range(20)
        for rank, match in enumerate(
            brute_force_top_k(vectors[query_id], vectors, query_id, 3), 1
        )
    ]
    with pytest.raises(ValueError, match="positive"):
        top_k(vectors_df, vectors_df, 0)
