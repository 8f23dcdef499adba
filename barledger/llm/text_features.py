"""Language-independent features that distinguish prose from lists, spam and repetitive text."""

import math
import operator
import string
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

_CHARACTER_CLASSES = {
    "upper_case": string.ascii_uppercase,
    "digits": string.digits,
    "exclamations": "!?",
    "separators": "|\t/\\",
    "symbols": "#$%&*+<=>@^_`~[]{}",
    "sentence_marks": ".,;:",
}
_CHARACTER_CLASS_MASKS = np.array(
    [
        np.isin(np.arange(256), list(chars.encode()))
        for chars in _CHARACTER_CLASSES.values()
    ],
    np.float64,
)
_SENTENCE_ENDS = (b".", b"?", b'"', "。".encode())

FEATURES = (
    *_CHARACTER_CLASSES,
    "words_said_twice_running",
    "commonest_word",
    "vocabulary_growth",
    "repeated_lines",
    "lines_ending_sentences",
    "word_length",
)


def text_features(text: Column) -> Column:
    """Compute `FEATURES` over each full text as a float array, or null if it has no words."""

    @F.arrow_udf("array<float>")
    def extract_features_udf(texts: pa.Array) -> pa.Array:
        return pa.array(
            [extract_features(text.as_py()) for text in texts], pa.list_(pa.float32())
        )

    return extract_features_udf(text.cast("binary"))


def extract_features(text: bytes) -> list[float] | None:
    """Extract features. Most are ratios, square-rooted to separate small values from zero."""
    words = text.split()
    if not words:
        return None
    word_counts = Counter(words)
    lines = [line for line in map(bytes.strip, text.splitlines()) if line]
    char_class_counts = _CHARACTER_CLASS_MASKS @ np.bincount(
        np.frombuffer(text, np.uint8), minlength=256
    )
    ratios = [
        *char_class_counts / len(text),
        sum(map(operator.eq, words, words[1:])) / len(words),
        (max(word_counts.values()) - 1) / len(words),
    ]
    return [
        *map(math.sqrt, ratios),
        math.log1p(len(word_counts)) / math.log1p(len(words)),
        1 - len(set(lines)) / len(lines),
        sum(line.endswith(_SENTENCE_ENDS) for line in lines) / len(lines),
        math.log(len(text) / len(words)),
    ]
