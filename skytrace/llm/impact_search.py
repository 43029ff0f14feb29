"""Exact top-k inner-product search with an impact-ordered, score-at-a-time index.

Each dimension's postings are split into segments by quantised value. A query processes segments in
descending order of impact, which is the query weight times that value (Anh and Moffat, "Pruned
query evaluation using pre-computed impacts", 2006). No remaining posting can contribute more than
the next impact, which gives an upper bound on every score. Once that bound prunes all but a few
candidates for the top k, the query terminates early and those candidates are scored exactly.

Vectors and queries are both hash-partitioned into blocks of bounded size. Each pair of blocks is
searched independently, and Spark merges their top results.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skytrace.operators.rows import shuffle_partitions
from skytrace.scratch import materialize

_LONG_MAX = 2**63 - 1
_ROUNDING_TOLERANCE = 1e-9
# Block pairs are hash-partitioned, so extra tasks reduce the chance that two pairs share a task.
_TASKS_PER_CELL = 4
_MATCHES_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.int64()}
)


@dataclass(frozen=True)
class IndexOptions:
    """Search tuning options, which affect performance but never the results.

    A block holds about ``block_postings`` vector components or ``query_block_rows`` queries. Values
    of each sign are quantised into ``impact_levels`` segments. A query runs up to ``rounds``
    pruning rounds, stopping once at most ``rescore_share`` of a block may still be in the top k.
    """

    block_postings: int = 2**20
    query_block_rows: int = 2**14
    impact_levels: int = 16
    rounds: int = 6
    rescore_share: float = 0.05


def to_fixed_point(vector: Column | str, scale: int = 256) -> Column:
    """Map each component to ``floor(scale * x)``, saturating at 64 bits, or null if not finite."""

    def scale_component(x: Column) -> Column:
        value = x.cast("double")
        return F.when(F.abs(value) < math.inf, F.floor(value * scale))

    return F.transform(vector, scale_component)


def top_k(
    queries: DataFrame,
    vectors: DataFrame,
    k: int,
    options: IndexOptions = IndexOptions(),
) -> DataFrame:
    """Return each query's top ``k`` vectors as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Both inputs need a ``vec_id`` and an integer ``vector``; other columns are ignored. The score is
    the inner product, saturating at 64 bits, with shorter vectors zero-padded. Ranks start at 1,
    ties go to the smaller ID, and a query never matches its own ID. Rows with a null ID, vector or
    component are dropped. Inputs are deduplicated by ID, keeping the lexicographically smallest
    vector.
    """
    if k < 1:
        raise ValueError("k must be positive")
    vectors = _prepare_vectors(vectors)
    queries = _prepare_vectors(queries)
    n_rows, width = vectors.agg(F.count("*"), F.max(F.size("vector"))).first()
    n_blocks = _block_count(n_rows, max(1, options.block_postings // (width or 1)))
    # Every query block replicates all vectors, so only split queries further to use idle cores.
    n_cores = vectors.sparkSession.sparkContext.defaultParallelism
    n_query_blocks = max(
        _block_count(queries.count(), options.query_block_rows),
        _block_count(n_cores, n_blocks),
    )
    n_partitions = _TASKS_PER_CELL * min(
        n_blocks * n_query_blocks, shuffle_partitions(vectors.sparkSession)
    )

    def group_by_block_pair(
        df: DataFrame,
        bucket_col: str,
        n_buckets: int,
        replica_col: str,
        n_replicas: int,
    ):
        replicated_df = df.select(
            "*",
            F.pmod(F.xxhash64("vec_id"), F.lit(n_buckets))
            .cast("int")
            .alias(bucket_col),
            F.explode(F.sequence(F.lit(0), F.lit(n_replicas - 1))).alias(replica_col),
        )
        return replicated_df.repartition(n_partitions, "block", "query_block").groupBy(
            "block", "query_block"
        )

    def search_block_pair(query_block: pa.Table, vector_block: pa.Table) -> pa.Table:
        if not len(query_block) or not len(vector_block):
            return _MATCHES_SCHEMA.empty_table()
        index = ImpactIndex(
            vector_block["vec_id"].to_numpy(),
            _to_padded_matrix(vector_block["vector"]),
            options,
        )
        weights = _to_padded_matrix(
            pc.list_slice(query_block["vector"], 0, index.width), index.width
        )
        matches = [
            {"query_id": query_id, "vec_id": vec_id, "score": score}
            for query_id, query in zip(query_block["vec_id"].to_pylist(), weights)
            for vec_id, score in index.search(query, k, query_id)
        ]
        return pa.Table.from_pylist(matches, _MATCHES_SCHEMA)

    block_matches = (
        group_by_block_pair(queries, "query_block", n_query_blocks, "block", n_blocks)
        .cogroup(
            group_by_block_pair(
                vectors, "block", n_blocks, "query_block", n_query_blocks
            )
        )
        .applyInArrow(search_block_pair, "query_id long, vec_id long, score long")
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    ranked_df = block_matches.select("query_id", rank.alias("rank"), "vec_id", "score")
    return ranked_df.filter(F.col("rank") <= k)


class ImpactIndex:
    """Index of one vector block: its posting segments, plus the raw vectors for exact scoring."""

    def __init__(
        self, ids: np.ndarray, vectors: np.ndarray, options: IndexOptions
    ) -> None:
        self.ids = ids
        self.vectors = vectors
        self.options = options
        self.width = vectors.shape[1]
        rows, dimensions = np.nonzero(vectors)
        values = vectors[rows, dimensions].astype(np.float64)
        self.largest = np.abs(values).max(initial=0)
        self.postings_per_row = np.bincount(rows, minlength=len(ids))

        # Clip outliers to the top level so they do not push all other values into the lowest.
        n_levels = options.impact_levels
        clip_value = np.quantile(np.abs(values), 0.999) if len(values) else 1
        level = np.clip(
            np.floor(values * n_levels / clip_value), -n_levels - 1, n_levels
        ).astype(np.int64)
        segment = dimensions * (2 * n_levels + 2) + level
        order = np.argsort(segment, kind="stable")
        _, starts, self.lengths = np.unique(
            segment[order], return_index=True, return_counts=True
        )
        self.postings = np.split(rows[order], starts[1:])
        self.dimension = dimensions[order][starts]
        self.low = np.minimum.reduceat(values[order], starts)
        self.high = np.maximum.reduceat(values[order], starts)

    def search(self, query: np.ndarray, k: int, own_id: int) -> list[tuple[int, int]]:
        """Return the IDs and exact scores of the top ``k`` vectors, excluding ``own_id``."""
        candidates = self.possible_members(query, k, np.flatnonzero(self.ids != own_id))
        scores = self._exact_scores(query, candidates)
        top_indices = np.lexsort((self.ids[candidates], -scores))[:k]
        return list(
            zip(
                self.ids[candidates[top_indices]].tolist(), scores[top_indices].tolist()
            )
        )

    def possible_members(
        self, query: np.ndarray, k: int, candidates: np.ndarray
    ) -> np.ndarray:
        """Return the candidate row indices whose score upper bound may reach the top ``k``."""
        weight = query[self.dimension].astype(np.float64)
        max_contribution = np.maximum(weight * self.low, weight * self.high)
        impact = np.abs(weight) * np.maximum(-self.low, self.high)
        order = np.argsort(-impact)[: np.count_nonzero(impact)]
        next_impact = np.append(impact[order], 0)
        tolerance = _ROUNDING_TOLERANCE * self._score_limit(query)
        rescore_limit = max(k, self.options.rescore_share * len(self.ids))

        partial_scores = np.zeros(len(self.ids))
        n_remaining = self.postings_per_row.copy()
        n_visited, threshold = 0, -math.inf
        for segments in self._rounds(order):
            if len(candidates) <= rescore_limit:
                break
            posting_rows = np.concatenate(
                [self.postings[segment] for segment in segments.tolist()]
            )
            contributions = np.repeat(
                max_contribution[segments], self.lengths[segments]
            )
            partial_scores += np.bincount(posting_rows, contributions, len(self.ids))
            n_remaining -= np.bincount(posting_rows, minlength=len(self.ids))
            n_visited += len(segments)

            top_candidates = candidates[
                np.argpartition(partial_scores[candidates], -k)[-k:]
            ]
            threshold = max(
                threshold, float(self._exact_scores(query, top_candidates).min())
            )
            upper_bounds = (
                partial_scores[candidates]
                + n_remaining[candidates] * next_impact[n_visited]
                + tolerance
            )
            candidates = candidates[
                np.maximum(upper_bounds, -float(_LONG_MAX)) >= threshold
            ]
        return candidates

    def _rounds(self, order: np.ndarray) -> list[np.ndarray]:
        """Split the ordered segments into batches with roughly equal numbers of postings."""
        cumulative_counts = np.cumsum(self.lengths[order])
        total = self.lengths[order].sum()
        boundaries = np.linspace(0, total, self.options.rounds, endpoint=False)[1:]
        return [
            batch
            for batch in np.split(order, cumulative_counts.searchsorted(boundaries))
            if len(batch)
        ]

    def _score_limit(self, query: np.ndarray) -> float:
        return np.abs(query.astype(np.float64)).sum() * self.largest

    def _exact_scores(self, query: np.ndarray, rows: np.ndarray) -> np.ndarray:
        if self._score_limit(query) < _LONG_MAX / 2:
            return self.vectors[rows] @ query
        scores = self.vectors[rows].astype(object) @ query.astype(object)
        return scores.clip(-_LONG_MAX, _LONG_MAX).astype(np.int64)


def _prepare_vectors(df: DataFrame) -> DataFrame:
    valid_df = df.filter(F.col("vec_id").isNotNull() & ~F.exists("vector", F.isnull))
    return materialize(
        valid_df.groupBy(F.col("vec_id").cast("long").alias("vec_id")).agg(
            F.min(F.col("vector").cast("array<long>")).alias("vector")
        )
    )


def _block_count(n_rows: int, block_size: int) -> int:
    return max(1, math.ceil(n_rows / block_size))


def _to_padded_matrix(vectors: pa.ChunkedArray, min_width: int = 1) -> np.ndarray:
    """Stack vectors as matrix rows, zero-padded to the longest and to at least ``min_width``."""
    lengths = pc.list_value_length(vectors).to_numpy()
    matrix = np.zeros((len(lengths), max(min_width, lengths.max())), np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = pc.list_flatten(
        vectors
    ).to_numpy()
    return matrix
