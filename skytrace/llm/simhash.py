"""Near-duplicate detection with SimHash fingerprints and covering locality-sensitive hashing.

Two documents share an edge when the Hamming distance between their fingerprints is at most
``radius``. A covering family of bit masks (Pagh, "Locality-sensitive hashing without false
negatives", 2016) always includes a mask that clears all the differing bits, so every such pair
collides in at least one hash table.

Fingerprints are deduplicated before bucketing. A bucket that is still too large for one task is
split with a new covering family over the bits in which its members differ, which also introduces no
false negatives. Buckets emit spanning trees instead of all matching pairs.
"""

import itertools
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skytrace.llm.columns import document_key, unique_column_names, utf8
from skytrace.llm.skew import broadcast_if_small, salt
from skytrace.llm.words import iter_word_batches
from skytrace.operators.components import connected_components
from skytrace.scratch import materialize

BITS = 64
HASH_SEED = 42
_ALL_BITS = 2**BITS - 1
_BUCKETS_PER_BATCH = 1024


@dataclass(frozen=True)
class SimHashOptions:
    """SimHash settings. ``max_bucket`` caps fingerprints per bucket and never affects results."""

    shingle_words: int = 4
    radius: int = 4
    max_bucket: int = 2048

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or self.radius < 0:
            raise ValueError("shingle_words must be positive and radius not negative")
        if self.max_bucket < 2**self.radius:
            raise ValueError("a bucket cannot be split below 2 ** radius fingerprints")


def near_duplicate_groups(
    docs: DataFrame, options: SimHashOptions = SimHashOptions()
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for each row of ``docs``.

    ``component_id`` is the smallest ``doc_id`` in the connected component. A text that is null or
    has no words gets fingerprint zero and is matched like any other. Duplicate rows are preserved.
    Rows with a null ``doc_id`` are matched too, but ``component_id`` is null only if every ID in
    the group is null. Other columns are ignored.
    """
    return _assign_duplicate_groups(docs, options).select(
        "key.doc_id", "fingerprint", F.col("leader.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame, options: SimHashOptions = SimHashOptions()
) -> DataFrame:
    """Deduplicate each group to the one row with the smallest ``doc_id``, keeping all columns.

    Null IDs sort last, and a row hash breaks ties between rows with the same ID.
    """
    key_col, row_col = unique_column_names(docs, "key", "tie")
    key_counts = (
        _assign_duplicate_groups(docs, options).groupBy("key", "leader").count()
    )
    is_leader = F.col("key") == F.col("leader")
    duplicate_keys = materialize(
        key_counts.filter(~is_leader | (F.col("count") > 1)).select(
            F.col("key").alias(key_col), is_leader.alias("stays")
        )
    )
    keyed = docs.withColumn(key_col, document_key())
    unique_docs = keyed.join(
        broadcast_if_small(duplicate_keys.select(key_col)), key_col, "left_anti"
    ).drop(key_col)

    tied_keys = duplicate_keys.filter("stays").select(key_col)
    if tied_keys.isEmpty():
        return unique_docs
    rows = docs.select(document_key().alias(key_col), F.struct("*").alias(row_col))
    tied_rows = rows.join(broadcast_if_small(tied_keys), key_col, "left_semi")
    deduped = tied_rows.groupBy(key_col).agg(
        F.min_by(row_col, F.xxhash64(F.col(row_col).cast("string"))).alias(row_col)
    )
    return unique_docs.union(deduped.select(f"{row_col}.*"))


def fingerprint(text: Column | str, shingle_words: int = 4) -> Column:
    """Compute a text's SimHash as a signed long: the bitwise majority of its XXH64 shingle hashes.

    Words are split on ASCII whitespace, and A to Z are lowercased. Every occurrence of a shingle
    counts, a text shorter than ``shingle_words`` forms a single shingle, and tied bits are zero.
    """

    @F.arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        return pa.array(
            (_simhash(text.as_py(), shingle_words) for text in texts), pa.int64()
        )

    return simhash(utf8(text))


def _shingle_hashes(text: bytes, shingle_words: int) -> Iterator[np.ndarray]:
    def hash_shingles(shingles: Iterable[Sequence[bytes]]) -> np.ndarray:
        seeds = itertools.repeat(HASH_SEED)
        return np.fromiter(
            map(xxhash.xxh64_intdigest, map(b" ".join, shingles), seeds), "<u8"
        )

    carryover, num_words = [], 0
    for batch in iter_word_batches(text):
        words, num_words = carryover + batch, num_words + len(batch)
        hashes = hash_shingles(
            zip(*(words[offset:] for offset in range(shingle_words)))
        )
        carryover = words[len(hashes) :]
        yield hashes
    if 0 < num_words < shingle_words:
        yield hash_shingles([carryover])


def _simhash(text: bytes, shingle_words: int) -> int:
    bit_counts = np.zeros(BITS, np.int64)
    num_shingles = 0
    for hashes in _shingle_hashes(text, shingle_words):
        bits = np.unpackbits(hashes.view(np.uint8), bitorder="little").reshape(-1, BITS)
        bit_counts += bits.sum(axis=0, dtype=np.uint32)
        num_shingles += len(hashes)
    majority = np.packbits(2 * bit_counts > num_shingles, bitorder="little")
    return int.from_bytes(majority.tobytes(), "little", signed=True)


def covering_masks(radius: int, free_bits: int = _ALL_BITS) -> list[int]:
    """Return signed masks such that any ``radius`` of the ``free_bits`` are cleared by some mask.

    Every mask preserves the bits outside ``free_bits``. Each free bit is assigned a non-zero vector
    over GF(2) with ``radius + 1`` dimensions. Each such vector also defines a mask, which clears
    the bits whose vectors are orthogonal to it. ``radius`` vectors cannot span the space, so some
    vector is orthogonal to them all. Unit vectors are assigned first, so that every mask retains a
    free bit, followed by the other odd-weight vectors, so that it retains half of them.
    """
    vectors = sorted(
        range(1, 2 ** (radius + 1)),
        key=lambda v: (v.bit_count() % 2 == 0, v.bit_count()),
    )
    bits = [1 << position for position in range(BITS) if free_bits >> position & 1]
    bit_vectors = list(zip(bits, itertools.cycle(vectors)))
    cleared_bits = (
        sum(
            bit
            for bit, bit_vector in bit_vectors
            if (bit_vector & vector).bit_count() % 2 == 0
        )
        for vector in vectors
    )
    return np.unique(~np.fromiter(cleared_bits, np.uint64)).view(np.int64).tolist()


def find_fingerprint_edges(
    fingerprints: DataFrame, options: SimHashOptions
) -> DataFrame:
    """Return edges (``a``, ``b``) between distinct ``fingerprint`` values.

    The edges yield the same connected components as the full set of pairs within the radius.
    """
    radius = options.radius

    @F.arrow_udf("array<long>")
    def build_split_masks(free_bits: pa.Array) -> pa.Array:
        masks = [covering_masks(radius, bits) for bits in free_bits.to_pylist()]
        return pa.array(masks, pa.list_(pa.int64()))

    bucket_cols = ["mask", "visible"]
    entries = _build_bucket_entries(
        fingerprints, F.lit(covering_masks(radius)).cast("array<long>")
    )
    completed_levels = []
    while True:
        bucket_stats = entries.groupBy(*bucket_cols).agg(
            F.count("*").alias("size"),
            F.bit_or("fingerprint")
            .bitwiseXOR(F.bit_and("fingerprint"))
            .alias("free_bits"),
        )
        oversized = materialize(bucket_stats.filter(F.col("size") > options.max_bucket))
        if oversized.isEmpty():
            break
        splits = materialize(
            oversized.select(
                *bucket_cols, build_split_masks("free_bits").alias("masks")
            )
        )
        splits = broadcast_if_small(splits)
        completed_levels.append(entries.join(splits, bucket_cols, "left_anti"))
        entries = materialize(
            _build_bucket_entries(entries.join(splits, bucket_cols), "masks").distinct()
        )

    edges = _find_bucket_edges(entries, radius)
    for level in completed_levels:
        edges = edges.union(_find_bucket_edges(level, radius))
    return edges.distinct()


def _build_bucket_entries(df: DataFrame, masks: Column | str) -> DataFrame:
    exploded = df.select(F.explode(masks).alias("mask"), "fingerprint")
    return exploded.withColumn(
        "visible", F.col("fingerprint").bitwiseAND(F.col("mask"))
    )


def _find_bucket_edges(entries: DataFrame, radius: int) -> DataFrame:
    def iter_edge_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), _BUCKETS_PER_BATCH):
                yield _find_spanning_edges(
                    batch["members"].slice(start, _BUCKETS_PER_BATCH), radius
                )

    # Most buckets hold one fingerprint, so map-side aggregation would only add a sort.
    buckets = entries.repartition("mask", "visible").groupBy("mask", "visible")
    members = buckets.agg(F.sort_array(F.collect_list("fingerprint")).alias("members"))
    collisions = members.filter(F.size("members") > 1).select("members")
    return collisions.mapInArrow(iter_edge_batches, "a long, b long")


def _find_spanning_edges(buckets: pa.ListArray, radius: int) -> pa.RecordBatch:
    """Connect each fingerprint to the smallest one in its component within these buckets."""
    members = buckets.flatten().to_numpy()
    sizes = buckets.value_lengths().to_numpy()
    bucket_end = np.repeat(np.cumsum(sizes), sizes)
    values, node_ids = np.unique(members, return_inverse=True)
    roots = np.arange(len(values))
    left = np.arange(len(members))
    for step in range(1, sizes.max()):
        left = left[left + step < bucket_end[left]]
        differing_bits = (members[left] ^ members[left + step]).view(np.uint64)
        matches = left[np.bitwise_count(differing_bits) <= radius]
        roots = _merge_trees(roots, node_ids[matches], node_ids[matches + step])
    is_child = roots != np.arange(len(values))
    return pa.record_batch({"a": values[roots[is_child]], "b": values[is_child]})


def _merge_trees(parents: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    while (unmerged := parents[a] != parents[b]).any():
        a, b = parents[a[unmerged]], parents[b[unmerged]]
        np.minimum.at(parents, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(parents, grandparents := parents[parents]):
            parents = grandparents
    return parents


def _assign_duplicate_groups(docs: DataFrame, options: SimHashOptions) -> DataFrame:
    """Return each row's ``key``, ``fingerprint`` and ``leader`` (its group's canonical key)."""
    doc_fingerprints = materialize(
        docs.select(
            document_key().alias("key"),
            fingerprint("text", options.shingle_words).alias("fingerprint"),
        )
    ).withColumn("salt", salt("key"))
    sort_key = F.struct(F.col("key.doc_id").isNull().alias("unnamed"), "key")
    vertices = materialize(
        doc_fingerprints.groupBy("fingerprint").agg(
            F.min(sort_key).alias("first"), F.collect_set("salt").alias("salts")
        )
    )
    components = connected_components(find_fingerprint_edges(vertices, options))
    labeled = materialize(
        vertices.join(
            components.toDF("fingerprint", "component"), "fingerprint", "left"
        )
    )

    matched = labeled.filter(F.col("component").isNotNull()).withColumn(
        "salt", salt("fingerprint")
    )
    leaders = matched.groupBy("component").agg(
        F.min("first").alias("first"), F.explode(F.collect_set("salt")).alias("salt")
    )
    with_leaders = (
        matched.drop("first").join(leaders, ["component", "salt"]).drop("salt")
    )
    groups = with_leaders.unionByName(
        labeled.filter(F.col("component").isNull())
    ).select(
        "fingerprint",
        F.explode("salts").alias("salt"),
        F.col("first.key").alias("leader"),
    )
    return doc_fingerprints.join(groups, ["fingerprint", "salt"]).select(
        "key", "fingerprint", "leader"
    )
