"""Language-agnostic text statistics: length, character distribution and repetition."""

import math
import operator
import string
import zlib
from collections import Counter
from itertools import pairwise

import numpy as np
from pyspark.sql import DataFrame

from forgelake.llm.inputs import select_text_bytes
from forgelake.llm.tasks import map_rows

_PROSE_PUNCTUATION = ".,;:'\"()-"
_BYTE_CLASSES = (
    string.ascii_lowercase.encode() + bytes(range(128, 256)),
    string.ascii_uppercase.encode(),
    string.digits.encode(),
    string.whitespace.encode(),
    _PROSE_PUNCTUATION.encode(),
    b"!?",
    bytes(
        ord(char)
        for char in string.punctuation
        if char not in f"{_PROSE_PUNCTUATION}!?"
    ),
)
_CLASS_TABLE = np.array(
    [[byte in members for byte in range(256)] for members in _BYTE_CLASSES], np.float64
)
_SENTENCE_ENDS = (b".", b"!", b"?", b'"')


def compute_text_statistics(text: bytes) -> np.ndarray:
    """Compute the statistics vector over the full text. An empty text gives all zeros."""
    words = text.split()
    lines = [line for line in map(bytes.strip, text.splitlines()) if line]
    word_counts = Counter(words)
    n_bytes, n_words, n_lines = (max(len(items), 1) for items in (text, words, lines))
    class_ratios = (
        _CLASS_TABLE
        @ np.bincount(np.frombuffer(text, np.uint8), minlength=256)
        / n_bytes
    )
    sizes = (len(words), len(text) / n_words, len(words) / n_lines)
    ratios = (
        len(word_counts) / n_words,
        len(set(pairwise(words))) / n_words,
        max(word_counts.values(), default=0) / n_words,
        sum(map(operator.eq, words, words[1:])) / n_words,
        len(set(lines)) / n_lines,
        sum(line.endswith(_SENTENCE_ENDS) for line in lines) / n_lines,
        min(len(zlib.compress(text, 1)), len(text)) / n_bytes,
    )
    return np.array([*map(math.log1p, sizes), *class_ratios, *ratios], np.float32)


NUM_STATISTICS = len(compute_text_statistics(b""))


def compute_document_statistics(docs: DataFrame) -> DataFrame:
    """Return ``doc_id`` and ``statistics`` for each input row, without a shuffle."""
    return map_rows(
        select_text_bytes(docs),
        lambda doc_id, text: (doc_id, compute_text_statistics(text)),
        "doc_id long, statistics array<float>",
    )
