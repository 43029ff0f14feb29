"""Predefined queries, each applying one operator to a full table in a corpus directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skytrace.llm import impact_search, language, mixing, quality, sharding, simhash
from skytrace.llm.columns import utf8
from skytrace.llm.corpus import MIX_HIERARCHY, SHARD_COUNT, read_corpus_table
from skytrace.llm.decontamination import benchmark_overlap
from skytrace.llm.license_templates import BASE_TEMPLATES, TEMPLATES
from skytrace.llm.licenses import scan_licenses
from skytrace.llm.main_text import extract_main_text
from skytrace.llm.warc import Archive
from skytrace.scratch import materialize, create_temp_dir


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash in hex and the smallest ID in its near-duplicate group."""
    groups = simhash.near_duplicate_groups(
        read_corpus_table(spark, data_dir, "documents")
    )
    return groups.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def nearest_embeddings(
    spark: SparkSession, data_dir: str, k: int = 5, query_every: int = 50
) -> DataFrame:
    """Return the top ``k`` neighbors of each query embedding by fixed-point inner product.

    Queries are the embeddings whose ID is a multiple of ``query_every``. Self-matches are excluded.
    """
    vectors = read_corpus_table(spark, data_dir, "embeddings").select(
        "vec_id", impact_search.to_fixed_point("embedding").alias("vector")
    )
    return impact_search.top_k(
        vectors.filter(F.col("vec_id") % query_every == 0), vectors, k
    )


def shard_manifest(
    spark: SparkSession, data_dir: str, shards: int = SHARD_COUNT
) -> DataFrame:
    """Return each document's shard and slot, and its shard if one more shard were added.

    ``size`` includes a trailing separator byte. ``law`` records that assignment depends only on
    the key.
    """
    doc_stats = materialize(
        read_corpus_table(spark, data_dir, "documents").select(
            "doc_id",
            (F.length(utf8("text")).cast("long") + 1).alias("size"),
            F.crc32(utf8("text")).alias("text_crc32"),
            F.lit("key").alias("law"),
        )
    )
    grown_shard = sharding.shard_for_key(
        F.col("doc_id"), sharding.equal_shard_weights(shards + 1)
    )
    weights = sharding.equal_shard_weights(shards)
    sharded = sharding.assign_shards(
        doc_stats, weights, identity=["doc_id", "text_crc32"]
    )
    return sharded.withColumn("grown_shard", grown_shard)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's per-view and combined quality probabilities and its classification."""
    return quality.score_quality(
        read_corpus_table(spark, data_dir, "documents"),
        read_corpus_table(spark, data_dir, "labels"),
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's main text and its length in code points."""
    pages = read_corpus_table(spark, data_dir, "pages").select("page_id", "url", "html")
    return extract_main_text(pages).withColumn("n_chars", F.length("text").cast("long"))


def training_mix(spark: SparkSession, data_dir: str, max_epochs: int = 3) -> DataFrame:
    """Sample a mixture with as many words as the corpus: one row per sampled document and epoch."""
    config = mixing.MixConfig(MIX_HIERARCHY, max_epochs=max_epochs)
    token_counts = materialize(
        read_corpus_table(spark, data_dir, "documents").select(
            "doc_id", "lang", "source", mixing.word_count("text").alias("n_tokens")
        )
    )
    sampled = mixing.sample_mixture(token_counts, config, F.col("n_tokens"))
    return sampled.select(
        "doc_id", *(level.node() for level in MIX_HIERARCHY), "epoch", "n_tokens"
    )


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licenses found in each document and where the three base templates match."""
    base_indices = [TEMPLATES.index(template) for template in BASE_TEMPLATES]
    scanned = scan_licenses(read_corpus_table(spark, data_dir, "documents")).withColumn(
        "base", F.filter("matches", lambda match: match["template"].isin(base_indices))
    )
    return scanned.select(
        "doc_id",
        "n_words",
        F.size("base").cast("long").alias("n_base"),
        F.array_min("base.start").alias("first_word"),
        F.array_max("base.start").alias("last_word"),
        F.array_join(F.sort_array(F.array_distinct("base.label")), ",").alias(
            "base_labels"
        ),
        F.array_join("labels", ",").alias("labels"),
        "score",
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a quarter of the documents from training.

    ``score`` is the margin over the second-best language, and ``rejected`` flags predictions whose
    margin is too small to be reliable.
    """
    docs = read_corpus_table(spark, data_dir, "documents")
    is_held_out = (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2)
    dictionaries = language.train_dictionaries(docs.filter(~is_held_out))
    return language.identify_languages(docs, dictionaries).select(
        "doc_id",
        is_held_out.alias("held_out"),
        F.col("best_language").alias("lang_pred"),
        F.col("margin").alias("score"),
        (F.col("language") == language.UNDETERMINED).alias("rejected"),
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages to a temporary directory and read back each record's metadata."""
    pages = read_corpus_table(spark, data_dir, "pages")
    records = Archive.write(pages, create_temp_dir(spark, "warc")).records()
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def contamination_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's benchmark overlap in words and a digest of the matched item IDs."""
    overlap = benchmark_overlap(
        read_corpus_table(spark, data_dir, "documents"),
        read_corpus_table(spark, data_dir, "benchmark"),
    )
    return overlap.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )
