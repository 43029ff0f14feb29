"""Two independent feature views of a document, used to train the quality classifiers.

The content view has word and character features. The metadata view uses only crawl metadata: the
page's source and language, its raw and compressed size, and its line layout.
"""

import operator
import string
from collections import Counter
from collections.abc import Iterator, Sequence, Set
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, Row
from pyspark.sql import functions as F

from skytrace.llm.columns import utf8
from skytrace.llm.logistic import Linear
from skytrace.llm.words import iter_word_batches

VIEW_NAMES = ("content", "metadata")
CATEGORY_COLUMNS = ("source", "lang")
MAX_CATEGORIES = 100

# Uppercase letters, digits, sentence punctuation, emphasis, menu separators, and other symbols.
_CHARACTER_CLASSES = (
    string.ascii_uppercase,
    string.digits,
    ".,;:",
    "!?",
    "|/\\<>",
    "#$%&*+=@^_`~{}[]",
)
_CHARACTER_CLASS_MASKS = np.array(
    [
        [chr(code) in char_class for code in range(256)]
        for char_class in _CHARACTER_CLASSES
    ],
    float,
)
# Smoothing terms added to ratio denominators, so one unusual symbol cannot dominate a short text.
_PRIOR_BYTES, _PRIOR_WORDS = 40, 8
_SHORT_WORD_BYTES, _LONG_WORD_BYTES = 3, 24


@dataclass(frozen=True)
class View:
    """A view's field ``name`` in the ``views()`` struct and its vocabulary of hashed categories."""

    name: str
    categories: tuple[int, ...] = ()

    @classmethod
    def of(cls, name: str, examples: Sequence[Row]) -> "View":
        """Build a view from the most frequent categories in the collected example structs."""
        counts = Counter(
            category for row in examples for category in row[name].categories
        )
        return cls(
            name, tuple(category for category, _ in counts.most_common(MAX_CATEGORIES))
        )

    def features(self, examples: Sequence[Row]) -> np.ndarray:
        """Return one feature row per example: one-hot categories, then the numeric features."""
        categories, measures = map(np.array, zip(*(row[self.name] for row in examples)))
        one_hot = [(categories == category).any(axis=1) for category in self.categories]
        return np.column_stack([*one_hot, measures])

    def log_odds(self, model: Linear, views: Column) -> Column:
        """Return the log-odds column of a model fit on ``features``. Unknown categories add 0."""
        view = views[self.name]
        weights = F.lit(model.weights.tolist())
        vocab = F.lit(list(self.categories)).cast("array<long>")

        def category_term(category: Column) -> Column:
            return F.zeroifnull(
                F.get(weights, F.array_position(vocab, category).cast("int") - 1)
            )

        def numeric_term(value: Column, index: Column) -> Column:
            return value * weights[index + len(self.categories)]

        terms = F.concat(
            F.transform(view["categories"], category_term),
            F.transform(view["measures"], numeric_term),
        )
        return F.aggregate(terms, F.lit(model.bias), lambda acc, term: acc + term)


def views(spam_words: Set[bytes]) -> Column:
    """Return a struct of both feature views. Numeric features are null if the text has no words."""

    @F.arrow_udf("struct<content array<float>, page array<float>>")
    def features_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        compressor = zstandard.ZstdCompressor(level=1)
        result_type = pa.struct(
            dict.fromkeys(["content", "page"], pa.list_(pa.float32()))
        )
        for texts in batches:
            rows = [
                _extract_features(text.as_py(), spam_words, compressor)
                for text in texts
            ]
            yield pa.array(rows, result_type)

    features = features_udf(utf8("text"))
    no_categories = F.array().cast("array<long>")
    categories = F.array(*(F.xxhash64(F.lit(name), name) for name in CATEGORY_COLUMNS))
    content = no_categories.alias("categories"), features["content"].alias("measures")
    metadata = categories.alias("categories"), features["page"].alias("measures")
    return F.struct(
        F.struct(*content).alias("content"), F.struct(*metadata).alias("metadata")
    )


def _extract_features(
    text: bytes, spam_words: Set[bytes], compressor: zstandard.ZstdCompressor
) -> tuple[list, list] | None:
    if not text.strip():
        return None
    return _extract_content_features(text, spam_words), _extract_page_features(
        text, compressor
    )


def _extract_content_features(text: bytes, spam_words: Set[bytes]) -> list[float]:
    """Return smoothed byte ratios per character class and ratios of anomalous and spam words."""
    class_counts = _CHARACTER_CLASS_MASKS @ np.bincount(
        np.frombuffer(text, np.uint8), minlength=256
    )
    batch_counts = [
        _word_counts(batch, spam_words) for batch in iter_word_batches(text)
    ]
    num_words, *anomaly_counts = np.sum(batch_counts, axis=0).tolist()
    return [
        *(class_counts / (len(text) + _PRIOR_BYTES)).tolist(),
        *(count / (num_words + _PRIOR_WORDS) for count in anomaly_counts),
    ]


def _word_counts(words: list[bytes], spam_words: Set[bytes]) -> list[int]:
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    adjacent_repeats = sum(map(operator.eq, words, words[1:]))
    top_word_repeats = max(Counter(words).values()) - 1
    repeated_bigrams = len(words) - 1 - len(set(zip(words, words[1:])))
    num_long_words = np.count_nonzero(lengths > _LONG_WORD_BYTES)
    short_word_indices = np.flatnonzero(lengths <= _SHORT_WORD_BYTES)
    max_short_word_gap = np.diff(short_word_indices, prepend=0, append=len(words)).max()
    num_spam_words = sum(map(spam_words.__contains__, words))
    repeat_counts = adjacent_repeats, top_word_repeats, repeated_bigrams
    return [
        len(words),
        *repeat_counts,
        num_long_words,
        max_short_word_gap,
        num_spam_words,
    ]


def _extract_page_features(
    text: bytes, compressor: zstandard.ZstdCompressor
) -> list[float]:
    """Return log-scaled sizes, the compression savings ratio, and the duplicate line ratio."""
    lines = text.splitlines()
    compressed_size = len(compressor.compress(text))
    sizes = [len(text), compressed_size, len(lines), max(map(len, lines))]
    return [
        *np.log1p(sizes).tolist(),
        (len(text) - compressed_size) / (len(text) + _PRIOR_BYTES),
        1 - len(set(lines)) / len(lines),
    ]
