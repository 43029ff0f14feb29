"""Column helpers shared by the corpus operators."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Matches runs of ASCII letters, digits and any non-ASCII characters.
WORD_PATTERN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def unique_column_names(df: DataFrame, *prefixes: str) -> list[str]:
    """Return temporary column names that do not collide with those of ``df``, ignoring case."""
    existing_names = {name.lower() for name in df.columns}
    suffix = "_"
    while any(f"{prefix}{suffix}" in existing_names for prefix in prefixes):
        suffix += "_"
    return [f"{prefix}{suffix}" for prefix in prefixes]


def utf8(text: Column | str) -> Column:
    """Encode a string column as UTF-8 bytes, treating null as empty."""
    return F.coalesce(text, F.lit("")).cast("binary")


def document_key() -> Column:
    """Build a join key that distinguishes documents even when ``doc_id`` is null or duplicated.

    Struct fields are compared null-safely, so a plain equi-join on this key drops no rows.
    """
    return F.struct("doc_id", F.xxhash64("text").alias("text_hash"))
