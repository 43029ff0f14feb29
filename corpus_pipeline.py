"""Five-stage pipeline that turns raw documents into training shards.

Each stage consumes the previous stage's output and is materialized before the next one starts,
so losing an executor recomputes at most part of one stage. All stages except the last preserve
the input columns. Empty input produces empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from skytrace.llm import decontamination, mixing, quality, sharding, simhash
from skytrace.llm.corpus import MIX_HIERARCHY, SHARD_COUNT, read_corpus_table
from skytrace.scratch import replace_materialized
from skytrace.session import build_session

# Cap at one epoch so mixing does not reintroduce duplicates. Sampling 80% leaves room to rebalance.
MIX_CONFIG = mixing.MixConfig(MIX_HIERARCHY, share=0.8, max_epochs=1)


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality documents using a classifier co-trained on the labels in ``sf_dir``.

    Null and blank texts are always dropped. Other rows are filtered only if both classes have labels.
    """
    model = quality.train_quality_model(
        docs, read_corpus_table(spark, sf_dir, "labels")
    )
    return quality.drop_low_quality(docs, model)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest ID (nulls last) in each near-duplicate cluster.

    Exact duplicates share a cluster, as do all texts that contain no words.
    """
    return simhash.drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that overlap the benchmark in ``sf_dir``. Null and empty texts are kept."""
    return decontamination.drop_contaminated(
        docs, read_corpus_table(spark, sf_dir, "benchmark")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample documents to approximate the target domain, language and source weights.

    A null language or source is its own stratum, and rows that share an ID are sampled together.
    """
    return mixing.sample_mixture(
        docs, MIX_CONFIG, mixing.word_count("text"), epoch=None
    )


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign a unique (``shard``, ``slot``) pair to every row, including duplicates and null IDs."""
    weights = sharding.equal_shard_weights(SHARD_COUNT)
    return sharding.assign_shards(docs, weights, identity=["doc_id", "text"])


STAGES = [
    ("quality_classifier", filter_quality),
    ("simhash_near_dedup", drop_near_duplicates),
    ("benchmark_decontamination", decontaminate),
    ("source_mixing", mix_sources),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, keeping only the latest result on disk."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = replace_materialized(docs, stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description="Prepare a corpus for training.")
    parser.add_argument(
        "data", help="folder with the tables documents, labels and benchmark"
    )
    parser.add_argument("output", help="new folder for the shards")
    args = parser.parse_args()
    sharding.write_shards(run(build_session("corpus pipeline"), args.data), args.output)


if __name__ == "__main__":
    main()
