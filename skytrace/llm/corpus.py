"""Table reader and preparation settings for a corpus directory."""

from pyspark.sql import DataFrame, SparkSession

from skytrace.llm.mixing import MixLevel

SHARD_COUNT = 16

# Maps each source to a domain and sets the target weights at each level of the data mix.
MIX_HIERARCHY = (
    MixLevel(
        "domain",
        column="source",
        members={
            "news": [f"src{number}" for number in range(10, 15)],
            "books": [f"src{number}" for number in range(15, 20)],
        },
        others="web",
        weights={"web": 0.5, "news": 0.2, "books": 0.3},
    ),
    MixLevel(
        "lang",
        "lang",
        {"en": 0.55, "de": 0.15, "fr": 0.15, "es": 0.15},
        default_weight=0.05,
    ),
    MixLevel("source", "source"),
)


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the ``documents``, ``labels``, ``benchmark``, ``pages`` or ``embeddings`` table."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")
