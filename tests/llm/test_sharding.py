"""Rendezvous sharding tests: balance, stability and slot assignment."""

import math
import zlib
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest
import xxhash

from skytrace.llm import queries
from skytrace.llm.sharding import (
    assign_shards,
    equal_shard_weights,
    find_reassigned_keys,
    write_shards,
)
from tests.llm.samples import documents, read_rows, with_clashing_columns, write_corpus


def get_rendezvous_shard(key: int, num_shards: int) -> int:
    seed = xxhash.xxh64_intdigest(str(key), 42)
    return max(
        range(num_shards),
        key=lambda shard: xxhash.xxh64_intdigest(shard.to_bytes(4, "little"), seed),
    )


def assert_contiguous_slots(rows) -> None:
    slots_by_shard = defaultdict(list)
    for row in rows:
        slots_by_shard[row.shard].append(row.slot)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


def test_manifest_matches_reference_rendezvous_hashing(spark, medium_dir):
    rows = queries.shard_manifest(spark, medium_dir).collect()
    assert_contiguous_slots(rows)
    texts = {
        doc["doc_id"]: doc["text"].encode()
        for doc in read_rows(medium_dir, "documents")
    }
    assert sorted((*row[:5], row.grown_shard) for row in rows) == [
        (
            n,
            len(text) + 1,
            zlib.crc32(text),
            "key",
            get_rendezvous_shard(n, 16),
            get_rendezvous_shard(n, 17),
        )
        for n, text in sorted(texts.items())
    ]


def test_manifest_treats_null_text_as_empty(spark, tmp_path):
    data_dir = write_corpus(
        tmp_path, documents=[(1, None), (2, ""), (3, "é" * 500_000)]
    )
    sizes = sorted(row[:3] for row in queries.shard_manifest(spark, data_dir).collect())
    assert sizes == [
        (1, 1, 0),
        (2, 1, 0),
        (3, 1_000_001, zlib.crc32("é".encode() * 500_000)),
    ]


def test_documents_with_same_id_are_interleaved_within_shard(spark, tmp_path):
    rows = [(n if n % 3 else None, f"text {n}") for n in range(900)]
    manifest = queries.shard_manifest(
        spark, write_corpus(tmp_path, documents=rows), 2
    ).collect()
    assert_contiguous_slots(manifest)
    null_id_rows = [row for row in manifest if row.doc_id is None]
    assert len({row.shard for row in null_id_rows}) == 1
    slots = {row.slot for row in null_id_rows}
    assert sum(slot + 1 not in slots for slot in slots) > len(slots) / 3


def test_shard_sizes_are_proportional_to_weights(spark):
    sharded_df = assign_shards(
        spark.range(20_000).toDF("doc_id"), {0: 1, 1: 3, 5: 4, 9: 0}
    )
    sizes = dict(sharded_df.groupBy("shard").count().collect())
    assert sizes == pytest.approx({0: 2500, 1: 7500, 5: 10_000}, rel=0.06)


def test_resharding_moves_keys_only_to_added_or_from_removed_shard(spark):
    keys_df = spark.range(9000).toDF("doc_id")
    weights = equal_shard_weights(8)
    moved_counts = Counter(
        row.to_shard
        for row in find_reassigned_keys(
            keys_df, weights, equal_shard_weights(9)
        ).collect()
    )
    assert moved_counts == pytest.approx({8: 1000}, rel=0.1)
    assert {
        row.from_shard
        for row in find_reassigned_keys(keys_df, weights, weights | {3: 0}).collect()
    } == {3}


def test_slots_for_edge_case_rows_are_independent_of_partitioning(spark):
    rows = [(n % 7 or None, f"text {n % 11}") for n in range(200)] + [(5, None)]
    docs_df = with_clashing_columns(documents(spark, rows)).selectExpr(
        "*", "map(1, 2) AS tags"
    )
    docs_df = docs_df.selectExpr("*", "'old' AS slot")
    first_df, second_df = (
        assign_shards(docs_df.repartition(n), equal_shard_weights(3)) for n in (1, 5)
    )
    assert first_df.columns == [*docs_df.columns[:-1], "shard", "slot"]
    sharded_rows = first_df.drop("tags").collect()
    assert len(sharded_rows) == len(rows)
    assert_contiguous_slots(sharded_rows)
    assert Counter(sharded_rows) == Counter(second_df.drop("tags").collect())


def test_sharding_by_text_colocates_identical_texts(spark):
    docs_df = documents(spark, [(n, f"text {n % 5}") for n in range(60)])
    sharded_rows = assign_shards(docs_df, equal_shard_weights(4), key="text").collect()
    assert_contiguous_slots(sharded_rows)
    assert len({(row.text, row.shard) for row in sharded_rows}) == 5


def test_written_blocks_contain_consecutive_slots(spark, tmp_path):
    sharded_df = assign_shards(spark.range(100).toDF("doc_id"), equal_shard_weights(2))
    write_shards(sharded_df, str(tmp_path / "shards"), rows_per_file=20)
    (block_path,) = tmp_path.glob("shards/shard=1/block=1/*.parquet")
    assert pq.ParquetFile(block_path).read()["slot"].to_pylist() == list(range(20, 40))
    assert pq.read_table(tmp_path / "shards").num_rows == 100


@pytest.mark.parametrize("weights", [{}, {0: 0}, {0: -1, 1: 1}, {0: math.nan}])
def test_rejects_invalid_weights(spark, weights):
    with pytest.raises(ValueError, match="weights"):
        assign_shards(documents(spark, []), weights)
