"""Learn words that indicate low-quality documents, so that well-formed spam is also detected."""

import itertools

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skytrace.llm.columns import utf8
from skytrace.llm.words import iter_word_batches
from skytrace.scratch import materialize

MIN_BAD_TEXTS = 5
MIN_RATIO = 10


def learn_spam_words(examples: DataFrame, max_words: int) -> frozenset[bytes]:
    """Return words that are at least ``MIN_RATIO`` times as frequent in bad texts as in good ones.

    ``examples`` has ``text`` and ``label`` columns, with 0 for bad and 1 for good. Examples are
    deduplicated, and each word counts once per text. If more than ``max_words`` qualify, those that
    occur in the most bad texts are returned. The result is empty unless both classes are present.
    """

    @F.arrow_udf("array<binary>")
    def distinct_words(texts: pa.Array) -> pa.Array:
        word_sets = (
            set(itertools.chain.from_iterable(iter_word_batches(text.as_py())))
            for text in texts
        )
        return pa.array(map(list, word_sets), pa.list_(pa.binary()))

    count_exprs = [
        F.count_if(F.col("label") == label).alias(name)
        for label, name in enumerate(["bad", "good"])
    ]
    texts = materialize(examples.select(utf8("text").alias("text"), "label").distinct())
    total_bad, total_good = texts.agg(*count_exprs).first()
    if not total_bad or not total_good:
        return frozenset()
    words = texts.select("label", F.explode(distinct_words("text")).alias("word"))
    ratio = (F.col("bad") / total_bad) / ((F.col("good") + 1) / (total_good + 1))
    doc_frequencies = words.groupBy("word").agg(*count_exprs)
    candidates = doc_frequencies.filter(
        (F.col("bad") >= MIN_BAD_TEXTS) & (ratio >= MIN_RATIO)
    )
    top_words = candidates.orderBy(F.desc("bad"), "word").take(max_words)
    return frozenset(bytes(row.word) for row in top_words)
