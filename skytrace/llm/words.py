"""Tokenize text of any length in batches, without holding all words in memory."""

import re
from collections.abc import Iterator

PIECE_BYTES = 2**16
_WHITE_SPACE = re.compile(rb"\s")


def iter_word_batches(text: bytes) -> Iterator[list[bytes]]:
    """Yield batches of words, splitting on ASCII whitespace and lowercasing ASCII letters."""
    start = 0
    while start < len(text):
        delimiter = _WHITE_SPACE.search(text, start + PIECE_BYTES)
        end = delimiter.end() if delimiter else len(text)
        if words := text[start:end].lower().split():
            yield words
        start = end
