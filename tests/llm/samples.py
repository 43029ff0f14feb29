"""Builders for small test corpora. All texts, addresses and labels are synthetic."""

from pathlib import Path
from random import Random

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

TABLES = {
    "documents": pa.schema(
        {
            "doc_id": pa.int64(),
            "text": pa.string(),
            "lang": pa.string(),
            "source": pa.string(),
            "n_chars": pa.int64(),
        }
    ),
    "labels": pa.schema(
        {"doc_id": pa.int64(), "quality": pa.int32(), "toxic": pa.int32()}
    ),
    "benchmark": pa.schema({"item_id": pa.int64(), "text": pa.string()}),
    "pages": pa.schema(
        {"page_id": pa.int64(), "url": pa.string(), "html": pa.string()}
    ),
    "embeddings": pa.schema(
        {"vec_id": pa.int64(), "embedding": pa.list_(pa.float32())}
    ),
}
# Names that collide with the operators' internal columns, plus one that needs quoting.
CLASHING_NAMES = (
    "key key_ KEY__ salt tie_ count fingerprint component leaf leaf_ cut_ draw tokens overlap "
    "overlap_ views views_ label words votes matches score group_ range_ amount_ base_ page "
    "payload rank block a.b"
).split()
_SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo wu".split()


def make_arrow_table(name: str, rows: list[tuple]) -> pa.Table:
    """Build an Arrow table from tuples in schema order; omitted trailing columns are null."""
    return pa.Table.from_pylist(
        [dict(zip(TABLES[name].names, row)) for row in rows], TABLES[name]
    )


def table(spark: SparkSession, name: str, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(name, rows))


def documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return table(spark, "documents", rows)


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(F.lit("extra").alias(name) for name in CLASHING_NAMES))


def write_corpus(output_dir: Path, **tables: list[tuple]) -> str:
    """Write every corpus table as Parquet; omitted tables are written empty."""
    for name in TABLES:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def read_rows(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def run_sql(data_dir: str, statement: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in TABLES:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return connection.sql(statement).to_arrow_table()


def random_words(rng: Random, count: int) -> list[str]:
    return ["".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(count)]


def random_prose(rng: Random, num_sentences: int = 8) -> str:
    raw_sentences = (
        " ".join(random_words(rng, rng.randint(4, 14))) for _ in range(num_sentences)
    )
    return " ".join(f"{sentence.capitalize()}." for sentence in raw_sentences)
