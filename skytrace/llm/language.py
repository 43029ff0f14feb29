"""Compression-based language identification.

Each language has a Zstandard raw-content dictionary built from sample passages. A text is
compressed with each dictionary and assigned to the language with the smallest output. Predictions
with a narrow margin over the second best are rejected. The full text is compressed in chunks,
because the start of a long text would otherwise act as a better dictionary than any language's.

Zstandard's minimum dictionary match is four bytes, so very short texts barely compress. Ambiguous
texts are therefore rescored in UTF-16, where two letters are enough for a match.
"""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skytrace.llm.columns import utf8
from skytrace.scratch import materialize

UNDETERMINED = "und"
_LETTER = r"\p{L}"
_LETTERS_ONLY = bytes(
    code if code > 127 or chr(code).isalpha() else 32 for code in range(256)
)
_CHUNK_BYTES = 4096
_DECISIVE_MARGIN_BYTES = 24


@dataclass(frozen=True)
class TrainingOptions:
    """Limits on the training sample, which also bound the size of the model held by each task.

    Each language's dictionary uses one passage from each of at most ``passages`` texts. Training
    fails if ``lang`` has more than ``max_languages`` distinct values.
    """

    passages: int = 256
    passage_chars: int = 1024
    dictionary_bytes: int = 32 * 2**10
    max_languages: int = 512
    seed: int = 0


def train_dictionaries(
    docs: DataFrame, options: TrainingOptions = TrainingOptions()
) -> dict[str, bytes]:
    """Train one compression dictionary per ``lang``, ordered by descending language frequency.

    Texts are deduplicated and sampled by a seeded hash. Rows with a null ``lang`` or no letters
    are ignored, and an empty input produces no dictionaries.
    """
    examples = docs.filter(
        F.col("lang").isNotNull() & F.col("text").rlike(_LETTER)
    ).select("lang", F.xxhash64(F.lit(options.seed), "text").alias("draw"), "text")
    text_hashes = materialize(examples.drop("text").distinct())
    counts = text_hashes.groupBy("lang").count().orderBy(F.desc("count"), "lang")
    languages = [row.lang for row in counts.take(options.max_languages + 1)]
    if len(languages) > options.max_languages:
        raise ValueError(
            f"the documents have more than {options.max_languages} languages"
        )

    rank = F.row_number().over(Window.partitionBy("lang").orderBy("draw"))
    sampled_hashes = text_hashes.withColumn("rank", rank).filter(
        F.col("rank") <= options.passages
    )
    sample = examples.join(F.broadcast(sampled_hashes), ["lang", "draw"], "left_semi")
    n_offsets = F.greatest(F.length("text") - (options.passage_chars - 1), F.lit(1))
    passage = F.substring(
        "text", (F.pmod("draw", n_offsets) + 1).cast("int"), options.passage_chars
    )
    excerpts = sample.withColumn("text", _to_lowercase_utf8(passage)).distinct()
    passages = {language: [] for language in languages}
    for lang, _, text in sorted(excerpts.collect()):
        passages[lang].append(_normalize_letters(bytes(text)))
    return {
        lang: _build_dictionary(texts, options.dictionary_bytes)
        for lang, texts in passages.items()
    }


def identify_languages(
    docs: DataFrame, dictionaries: Mapping[str, bytes], min_margin: float = 0.02
) -> DataFrame:
    """Return ``doc_id``, ``best_language``, ``margin`` and ``language`` per row of ``docs``.

    Predictions use only ``text``. The margin is the fraction by which the best compressed size is
    below the second best, or 1 if there is only one dictionary; ties go to the earlier dictionary.
    ``language`` is the best language if the margin is at least ``min_margin``, otherwise ``und``.
    If the text is null or has no letters, or there are no dictionaries, both language columns are
    ``und`` and the margin is 0. Duplicate rows are preserved, and other columns are ignored.
    """
    languages = list(dictionaries)
    contents = list(dictionaries.values())

    @F.arrow_udf("struct<best_language string, margin double>")
    def predict_languages(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        fast_encoders = [_Encoder(content, "utf-8", level=5) for content in contents]
        fallback_encoders = [
            _Encoder(content, "utf-16-le", level=16) for content in contents
        ]

        def classify_text(text: bytes | None) -> tuple[str, float]:
            if text is None or not languages:
                return UNDETERMINED, 0.0
            if len(languages) == 1:
                return languages[0], 1.0
            normalized = _normalize_letters(text)
            for encoders in (fast_encoders, fallback_encoders):
                sizes = [encoder.size_of(normalized) for encoder in encoders]
                best_size, second_size = sorted(sizes)[:2]
                if second_size - best_size >= _DECISIVE_MARGIN_BYTES:
                    break
            return languages[sizes.index(best_size)], 1 - best_size / second_size

        result_type = pa.struct({"best_language": pa.string(), "margin": pa.float64()})
        for texts in batches:
            yield pa.array([classify_text(text.as_py()) for text in texts], result_type)

    valid_text = F.when(F.col("text").rlike(_LETTER), _to_lowercase_utf8(F.col("text")))
    predictions = docs.select(
        "doc_id", predict_languages(valid_text).alias("choice")
    ).select("doc_id", "choice.*")
    accepted_language = F.when(F.col("margin") >= min_margin, F.col("best_language"))
    return predictions.withColumn("language", accepted_language.otherwise(UNDETERMINED))


def _to_lowercase_utf8(text: Column) -> Column:
    return utf8(F.lower(text))


def _normalize_letters(text: bytes) -> bytes:
    """Delimit words with single spaces, dropping language-neutral ASCII digits and punctuation."""
    return b" ".join([b"", *text.translate(_LETTERS_ONLY).split(), b""])


def _build_dictionary(passages: list[bytes], max_bytes: int) -> bytes:
    """Concatenate an even share of each distinct passage so that no single document dominates."""
    unique_passages = list(dict.fromkeys(passages))
    content = b""
    for i, passage in enumerate(sorted(unique_passages, key=len)):
        content += passage[: (max_bytes - len(content)) // (len(unique_passages) - i)]
    return content


class _Encoder:
    """A Zstandard compressor preloaded with one language's dictionary."""

    def __init__(self, content: bytes, charset: str, level: int) -> None:
        self._charset = charset
        content = self._in_charset(content)
        params = zstandard.ZstdCompressionParameters.from_level(
            level,
            source_size=_CHUNK_BYTES,
            dict_size=len(content),
            min_match=4,
            write_content_size=False,
        )
        dictionary = zstandard.ZstdCompressionDict(
            content, dict_type=zstandard.DICT_TYPE_RAWCONTENT
        )
        dictionary.precompute_compress(compression_params=params)
        self._compressor = zstandard.ZstdCompressor(
            dict_data=dictionary, compression_params=params
        )

    def size_of(self, text: bytes) -> int:
        text = self._in_charset(text)
        chunks = (
            text[start : start + _CHUNK_BYTES]
            for start in range(0, len(text), _CHUNK_BYTES)
        )
        return sum(len(self._compressor.compress(chunk)) for chunk in chunks)

    def _in_charset(self, text: bytes) -> bytes:
        if self._charset == "utf-8":
            return text
        return text.decode(errors="ignore").encode(self._charset)
