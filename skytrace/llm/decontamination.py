"""Benchmark contamination detection for training documents, based on winnowing.

Winnowing keeps the minimum k-gram hash in each sliding window as a fingerprint (Schleimer,
Wilkerson and Aiken, "Winnowing: local algorithms for document fingerprinting", 2003). A word window
shared by two texts has the same minimum hash in both, so a join on fingerprints finds it. Each hit
is extended to its surrounding windows, whose words are then compared with the benchmark items,
which also rules out hash collisions. A hit is extended only once, however many items share its
fingerprint, so common phrases and repetitive texts do not cause a many-to-many join explosion.

The benchmark's size is measured first. A small one is broadcast and matched during the corpus scan,
avoiding a shuffle. A larger one uses a shuffle join, with the same result.
"""

import itertools
import string
from array import array
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from operator import itemgetter

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from skytrace.llm.columns import WORD_PATTERN, document_key, unique_column_names, utf8
from skytrace.llm.skew import broadcast_if_small, salt
from skytrace.llm.words import iter_word_batches
from skytrace.operators.rows import join_skewed
from skytrace.scratch import materialize

Span = tuple[int, int]

_SEPARATORS = bytes(code for code in range(128) if not chr(code).isalnum())
_NORMALIZATION_TABLE = bytes.maketrans(
    string.ascii_uppercase.encode() + _SEPARATORS,
    string.ascii_lowercase.encode() + b" " * len(_SEPARATORS),
)
_NGRAM_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_ITEM_OVERHEAD_BYTES = 64
_FINGERPRINT_SALTS = 32
_SPANS_TYPE = pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))
_PHRASES_TYPE = pa.list_(pa.struct({"phrase": pa.binary(), "places": _SPANS_TYPE}))
_OVERLAP_TYPE = pa.struct(
    {"n_words": pa.int64(), "item_ids": pa.list_(pa.string()), "spans": _SPANS_TYPE}
)


@dataclass(frozen=True)
class WinnowingOptions:
    """Settings for benchmark overlap detection.

    Every shared sequence of ``window_words`` words is detected, as is every shorter item that
    appears in full. The other two settings only affect performance: a larger ``gram_words`` gives
    more fingerprints but fewer false positives, and a benchmark larger than ``broadcast_bytes``
    uses a shuffle join.
    """

    window_words: int = 10
    gram_words: int = 6
    broadcast_bytes: int = 16 * 2**20

    def __post_init__(self) -> None:
        if min(self.window_words, self.gram_words) < 1:
            raise ValueError("windows and grams need at least one word")


def benchmark_overlap(
    docs: DataFrame,
    benchmark: DataFrame,
    options: WinnowingOptions = WinnowingOptions(),
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``n_hit``, ``item_ids`` and ``spans`` per row of ``docs``.

    Words are runs of ASCII letters, digits and any non-ASCII characters, with A to Z lowercased.
    A span is a maximal range of words, from ``start`` to ``end`` (exclusive), covered by windows
    of the items in ``benchmark`` (``item_id``, ``text``). ``n_hit`` counts the words inside the
    spans, and ``item_ids`` lists the distinct matching items, sorted as strings.

    Null text is treated as empty on both sides. Items with a null ID still match but are not
    listed. Duplicate documents are preserved, duplicate items count once, and other columns are
    ignored.
    """
    overlap_df = _with_overlap(
        docs.select("doc_id", "text"), "overlap", benchmark, options
    )
    lengths = F.transform("overlap.spans", lambda span: span["end"] - span["start"])
    return overlap_df.select(
        "doc_id",
        "overlap.n_words",
        F.aggregate(lengths, F.lit(0).cast("long"), lambda total, n: total + n).alias(
            "n_hit"
        ),
        F.sort_array("overlap.item_ids").alias("item_ids"),
        "overlap.spans",
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    options: WinnowingOptions = WinnowingOptions(),
) -> DataFrame:
    """Drop rows whose text overlaps the benchmark, preserving all columns."""
    (overlap_col,) = unique_column_names(docs, "overlap")
    overlap_df = _with_overlap(docs, overlap_col, benchmark, options)
    return overlap_df.where(F.size(F.col(overlap_col)["spans"]) == 0).drop(overlap_col)


def split_words(text: bytes) -> list[bytes]:
    return text.translate(_NORMALIZATION_TABLE).split()


def hash_words(words: Sequence[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def winnow(
    hashes: np.ndarray, window_size: int, gram_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash and position of each n-gram that has the minimum hash in some window.

    Ties go to the rightmost n-gram, so the selection depends only on the window's contents.
    """
    if not 0 < window_size <= len(hashes):
        return np.empty(0, np.int64), np.empty(0, np.int64)
    ngram_size = min(gram_words, window_size)
    ngram_hashes = np.full(len(hashes) - ngram_size + 1, window_size, np.uint64)
    for offset in range(ngram_size):
        ngram_hashes = (
            ngram_hashes * _NGRAM_HASH_MULTIPLIER
            + hashes[offset : offset + len(ngram_hashes)]
        )

    starts = np.arange(len(hashes) - window_size + 1)
    min_hashes = ngram_hashes[: len(starts)]
    min_positions = starts
    for offset in range(1, window_size - ngram_size + 1):
        candidates = ngram_hashes[offset : offset + len(starts)]
        min_positions = np.where(
            candidates <= min_hashes, starts + offset, min_positions
        )
        min_hashes = np.minimum(candidates, min_hashes)
    positions = np.flatnonzero(np.bincount(min_positions))
    return ngram_hashes[positions].view(np.int64), positions


def _iter_word_chunks(
    text: bytes, options: WinnowingOptions
) -> Iterator[tuple[int, list[bytes]]]:
    """Yield bounded ``(offset, words)`` chunks that overlap so no window is lost at a boundary."""
    offset, words = 0, []
    for batch in iter_word_batches(text.translate(_NORMALIZATION_TABLE)):
        consumed = max(len(words) - (options.window_words - 1), 0)
        offset = offset + consumed
        words = words[consumed:] + batch
        yield offset, words


def _compute_fingerprints(
    text: bytes, window_sizes: Sequence[int], options: WinnowingOptions
) -> np.ndarray:
    """Return the sorted, distinct fingerprints of a text for the given window sizes."""
    fingerprints = [np.empty(0, np.int64)]
    for _, words in _iter_word_chunks(text, options):
        hashes = hash_words(words)
        fingerprints += (
            winnow(hashes, size, options.gram_words)[0] for size in window_sizes
        )
    return np.unique(np.concatenate(fingerprints))


def _extend_hits(
    text: bytes,
    item_fingerprints: np.ndarray,
    window_sizes: Sequence[int],
    options: WinnowingOptions,
) -> tuple[int, dict[bytes, list[Span]]]:
    """Extend each hit on ``item_fingerprints`` to the windows that contain it.

    Returns the text's word count and a mapping from each distinct window phrase to all its spans.
    """
    n_words, spans_by_phrase = 0, defaultdict(list)
    for offset, words in _iter_word_chunks(text, options):
        n_words = offset + len(words)
        hashes = hash_words(words)
        for size in window_sizes:
            fingerprints, positions = winnow(hashes, size, options.gram_words)
            hits = positions[
                item_fingerprints.take(
                    item_fingerprints.searchsorted(fingerprints), mode="clip"
                )
                == fingerprints
            ]
            if not len(hits):
                continue
            shifts = np.arange(max(size - options.gram_words, 0) + 1)
            for start in np.unique(
                (hits[:, None] - shifts).clip(0, len(words) - size)
            ).tolist():
                phrase = b" ".join(words[start : start + size])
                spans_by_phrase[phrase].append((offset + start, offset + start + size))
    return n_words, spans_by_phrase


def _item_windows(words: list[bytes], options: WinnowingOptions) -> dict[bytes, int]:
    """Map each distinct window of an item to a byte offset in its space-joined words."""
    window_size = min(len(words), options.window_words)
    offsets = itertools.accumulate((len(word) + 1 for word in words), initial=0)
    starts = range(len(words) - window_size + 1 if words else 0)
    return {
        b" ".join(words[i : i + window_size]): offset
        for i, offset in zip(starts, offsets)
    }


def _merge_spans(spans: Iterable[Span]) -> list[Span]:
    merged = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = merged[-1][0], max(merged[-1][1], end)
        else:
            merged.append((start, end))
    return merged


class BenchmarkIndex:
    """In-memory index of a small benchmark: sorted fingerprints, plus windows to verify hits."""

    def __init__(
        self, items: Iterable[tuple[str | None, bytes]], options: WinnowingOptions
    ) -> None:
        self.options, self.items = options, []
        window_sizes = set()
        fingerprints = array("q")
        postings = array("Q")
        for item_id, text in items:
            if not (words := split_words(bytes(text))):
                continue
            window_size = min(len(words), options.window_words)
            normalized = b" ".join(words)
            window_sizes.add(window_size)
            fingerprints.extend(
                _compute_fingerprints(normalized, [window_size], options).tolist()
            )
            for phrase, offset in _item_windows(words, options).items():
                postings.extend(
                    (xxhash.xxh3_64_intdigest(phrase), len(self.items), offset)
                )
            self.items.append((item_id, normalized))
        self.windows = sorted(window_sizes)
        self.prints = np.unique(fingerprints)
        table = np.reshape(postings, (-1, 3))
        table = table[table[:, 0].argsort()]
        self.phrase_hashes = table[:, 0].copy()
        self.phrase_places = table[:, 1:].astype(np.uint32)

    def overlap(self, text: bytes) -> dict:
        """Return a text's ``n_words``, its overlapping ``spans`` and the matching ``item_ids``."""
        n_words, spans_by_phrase = _extend_hits(
            text, self.prints, self.windows, self.options
        )
        item_ids, spans = set(), []
        for phrase, phrase_spans in spans_by_phrase.items():
            if matching_ids := list(self._items_with(phrase)):
                item_ids.update(matching_ids)
                spans += phrase_spans
        return {
            "n_words": n_words,
            "item_ids": list(item_ids - {None}),
            "spans": _merge_spans(spans),
        }

    def _items_with(self, phrase: bytes) -> Iterator[str | None]:
        phrase_hash = np.uint64(xxhash.xxh3_64_intdigest(phrase))
        start, end = (
            self.phrase_hashes.searchsorted(phrase_hash, side)
            for side in ("left", "right")
        )
        for item_index, offset in self.phrase_places[start:end].tolist():
            item_id, normalized = self.items[item_index]
            if normalized.startswith(phrase, offset):
                yield item_id


def _with_overlap(
    docs: DataFrame, name: str, benchmark: DataFrame, options: WinnowingOptions
) -> DataFrame:
    """Add a struct column ``name`` with ``n_words``, ``item_ids`` and sorted ``spans``."""
    items = benchmark.select(
        F.col("item_id").cast("string"), utf8("text").alias("item_text")
    )
    size_bytes = (
        items.agg(F.sum(F.length("item_text") + _ITEM_OVERHEAD_BYTES)).first()[0] or 0
    )
    join = (
        _join_by_broadcast
        if size_bytes <= options.broadcast_bytes
        else _join_by_shuffle
    )
    return join(docs, name, items, options)


def _join_by_broadcast(
    docs: DataFrame, name: str, items: DataFrame, options: WinnowingOptions
) -> DataFrame:
    index = BenchmarkIndex(items.collect(), options)

    @F.arrow_udf(from_arrow_type(_OVERLAP_TYPE))
    def find_overlap(texts: pa.Array) -> pa.Array:
        return pa.array([index.overlap(text.as_py()) for text in texts], _OVERLAP_TYPE)

    # Mark the UDF nondeterministic so that a filter on its result does not evaluate it twice.
    return docs.withColumn(name, find_overlap.asNondeterministic()(utf8("text")))


def _join_by_shuffle(
    docs: DataFrame, name: str, items: DataFrame, options: WinnowingOptions
) -> DataFrame:
    @F.arrow_udf("array<binary>")
    def extract_windows(texts: pa.Array) -> pa.Array:
        windows = (
            list(_item_windows(split_words(text.as_py()), options)) for text in texts
        )
        return pa.array(windows, pa.list_(pa.binary()))

    @F.arrow_udf(from_arrow_type(_SPANS_TYPE))
    def merge_spans(batch: pa.Array) -> pa.Array:
        get_bounds = itemgetter("start", "end")
        return pa.array(
            [_merge_spans(map(get_bounds, spans.as_py())) for spans in batch],
            _SPANS_TYPE,
        )

    (key_col,) = unique_column_names(docs, "key")
    texts = docs.select(document_key().alias("key"), utf8("text").alias("text"))
    item_windows = items.select(
        "item_id", F.explode(extract_windows("item_text")).alias("phrase")
    )
    matches = join_skewed(
        _find_candidate_phrases(texts, items, options),
        item_windows.distinct(),
        "phrase",
    )
    matches_by_doc = matches.groupBy("key").agg(
        F.collect_set("item_id").alias("item_ids"),
        F.collect_set("places").alias("places"),
    )
    overlap_df = matches_by_doc.withColumn(
        "spans", merge_spans(F.flatten("places"))
    ).select(F.col("key").alias(key_col), F.struct("item_ids", "spans").alias(name))
    n_words = F.regexp_count(F.coalesce("text", F.lit("")), F.lit(WORD_PATTERN)).cast(
        "long"
    )
    array_cols = (
        F.coalesce(F.col(name)[field], F.array()).alias(field)
        for field in ("item_ids", "spans")
    )
    overlap = F.struct(n_words.alias("n_words"), *array_cols)
    keyed_docs = docs.withColumn(key_col, document_key())
    return (
        keyed_docs.join(overlap_df, key_col, "left")
        .withColumn(name, overlap)
        .drop(key_col)
    )


def _find_candidate_phrases(
    texts: DataFrame, items: DataFrame, options: WinnowingOptions
) -> DataFrame:
    """Return ``key``, ``phrase`` and ``places`` for each window around a fingerprint hit.

    Many documents may share a fingerprint, so the join is salted to reduce skew, with the
    benchmark's fingerprints replicated for each salt.
    """
    n_words = F.regexp_count(F.col("item_text").cast("string"), F.lit(WORD_PATTERN))
    items = items.withColumn("window", F.least(n_words, F.lit(options.window_words)))
    window_sizes = [row.window for row in items.select("window").distinct().collect()]

    @F.arrow_udf("array<long>")
    def fingerprint_texts(texts: pa.Array, sizes: pa.Array) -> pa.Array:
        fingerprints = (
            _compute_fingerprints(text.as_py(), n.as_py(), options)
            for text, n in zip(texts, sizes)
        )
        return pa.array(fingerprints, pa.list_(pa.int64()))

    @F.arrow_udf(from_arrow_type(_PHRASES_TYPE))
    def extend_hits(texts: pa.Array, hits: pa.Array) -> pa.Array:
        results = (
            _extend_hits(
                text.as_py(), doc_hits.values.to_numpy(), window_sizes, options
            )
            for text, doc_hits in zip(texts, hits)
        )
        return pa.array(
            (list(spans_by_phrase.items()) for _, spans_by_phrase in results),
            _PHRASES_TYPE,
        )

    item_fingerprints = items.select(
        F.explode(fingerprint_texts("item_text", F.array("window"))).alias("print")
    )
    salts = F.explode(F.sequence(F.lit(0), F.lit(_FINGERPRINT_SALTS - 1)))
    doc_fingerprints = texts.select(
        "key",
        (salt("key") % _FINGERPRINT_SALTS).alias("salt"),
        F.explode(fingerprint_texts("text", F.lit(window_sizes))).alias("print"),
    )
    hits = doc_fingerprints.join(
        item_fingerprints.distinct().withColumn("salt", salts),
        ["print", "salt"],
        "left_semi",
    )
    hits_by_doc = materialize(
        hits.groupBy("key").agg(F.collect_set("print").alias("hits"))
    )
    candidates = texts.join(broadcast_if_small(hits_by_doc), "key")
    return materialize(
        candidates.select("key", F.inline(extend_hits("text", F.sort_array("hits"))))
    )
