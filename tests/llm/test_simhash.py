"""SimHash clustering tests, checked against brute-force pairwise comparison."""

import itertools
import re
from collections import Counter
from random import Random

import numpy as np
import pytest
import xxhash

from skytrace.llm import queries, simhash, words
from tests.llm.samples import documents, random_prose, read_rows, with_clashing_columns


def plain_fingerprint(text: str | None) -> int:
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    tokens = re.findall(r"[^\x20\x09-\x0D]+", lowercased)
    shingles = [tokens[i : i + 4] for i in range(max(len(tokens) - 3, bool(tokens)))]
    hashes = np.array(
        [xxhash.xxh64_intdigest(" ".join(s), 42) for s in shingles], np.uint64
    )
    bit_counts = [np.count_nonzero(hashes & np.uint64(1 << bit)) for bit in range(64)]
    return sum(1 << bit for bit in range(64) if 2 * bit_counts[bit] > len(hashes))


def find_connected_components(nodes, edges) -> set[frozenset]:
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if b not in components[a]:
            components |= dict.fromkeys(merged := components[a] | components[b], merged)
    return set(components.values())


def cluster_by_brute_force(fingerprints, radius: int = 4) -> set[frozenset]:
    pairs = itertools.combinations(set(fingerprints), 2)
    return find_connected_components(
        fingerprints,
        [(a, b) for a, b in pairs if ((a ^ b) % 2**64).bit_count() <= radius],
    )


@pytest.mark.parametrize("radius", [0, 1, 2, 3, 4])
def test_masks_cover_every_difference_at_hamming_radius(radius):
    bit_combinations = itertools.combinations([1 << bit for bit in range(64)], radius)
    differences = np.fromiter(map(sum, bit_combinations), np.uint64)
    masks = np.array(simhash.covering_masks(radius)).view(np.uint64)
    assert np.any([differences & mask == 0 for mask in masks], axis=0).all()
    assert np.bitwise_count(masks).min() >= 32


def test_shingles_span_chunk_boundaries(spark):
    padding = " " * words.PIECE_BYTES
    long_word = "x" * words.PIECE_BYTES
    texts = [
        padding.join("abc"),
        padding.join("abcdef"),
        f"a {long_word}y {long_word} b\tc",
        f"{padding}{padding}",
    ]
    docs_df = documents(spark, list(enumerate(texts)))
    fingerprints = sorted(
        docs_df.select("doc_id", simhash.fingerprint("text")).collect()
    )
    assert [fp % 2**64 for _, fp in fingerprints] == list(map(plain_fingerprint, texts))


def test_near_duplicates_match_brute_force_clustering(spark, medium_dir):
    fingerprints = {
        doc["doc_id"]: plain_fingerprint(doc["text"])
        for doc in read_rows(medium_dir, "documents")
    }
    clusters = {
        fp: cluster
        for cluster in cluster_by_brute_force(fingerprints.values())
        for fp in cluster
    }
    canonical_ids = {
        clusters[fingerprints[doc_id]]: doc_id
        for doc_id in sorted(fingerprints, reverse=True)
    }
    expected = [
        (doc_id, f"{fp:016x}", canonical_ids[clusters[fp]])
        for doc_id, fp in fingerprints.items()
    ]
    assert len(canonical_ids) < len(fingerprints)
    assert sorted(queries.near_duplicates(spark, medium_dir).collect()) == sorted(
        expected
    )


@pytest.mark.parametrize("max_bucket", [16, 2048])
def test_splitting_oversized_buckets_preserves_connected_components(spark, max_bucket):
    rng = Random(1)
    neighborhoods = [
        {
            center ^ sum(1 << bit for bit in rng.sample(range(width), num_flips))
            for _ in range(150)
        }
        for center, width, num_flips in (
            (-(2**62), 12, 5),
            (0x1234_5678_9ABC_DEF0, 30, 5),
        )
    ]
    fingerprints = set().union(*neighborhoods)
    fingerprints_df = spark.createDataFrame(
        [(fp,) for fp in fingerprints], "fingerprint long"
    )
    edges = simhash.find_fingerprint_edges(
        fingerprints_df, simhash.SimHashOptions(max_bucket=max_bucket)
    ).collect()
    expected = cluster_by_brute_force(fingerprints)
    assert 2 < len(expected) < 150
    assert find_connected_components(fingerprints, edges) == expected


@pytest.fixture
def odd_rows() -> list[tuple]:
    rng = Random(2)
    long_text = random_prose(rng, 6000)
    short_text = "Two  WORDS"
    other_text = random_prose(rng)
    return [
        *[(9, long_text), (3, f"{long_text} tail"), (None, long_text)],
        *[
            (4, short_text),
            (4, short_text),
            (5, "two\x0bwords"),
            (6, "two\N{NO-BREAK SPACE}words"),
        ],
        *[(8, None), (7, ""), (10, " \n")],
        *[
            (11, "É"),
            (12, "é"),
            (9, other_text),
            (None, "nameless"),
            (None, "nameless"),
        ],
    ]


def test_edge_case_rows_are_assigned_expected_clusters(spark, odd_rows):
    clusters_df = simhash.near_duplicate_groups(
        with_clashing_columns(documents(spark, odd_rows))
    )
    components = [3, 3, 3, 4, 4, 4, 6, 7, 7, 7, 11, 12, 9, None, None]
    assert Counter(
        (doc_id, fp % 2**64, c) for doc_id, fp, c in clusters_df.collect()
    ) == Counter(
        (doc_id, plain_fingerprint(text), c)
        for (doc_id, text), c in zip(odd_rows, components)
    )


def test_deduplication_keeps_one_row_per_cluster(spark, odd_rows):
    docs_df = with_clashing_columns(documents(spark, odd_rows))
    deduplicated_df = simhash.drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert Counter(row[:2] for row in deduplicated_df.collect()) == Counter(
        odd_rows[i] for i in (1, 3, 6, 8, 10, 11, 12, 13)
    )
