"""Document-level features that distinguish prose from low-quality text in any space-delimited language."""

import math
import unicodedata
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

_CLASSES = (
    "lower",
    "upper",
    "digit",
    "space",
    "line_break",
    "stop",
    "comma",
    "outcry",
    "bracket",
    "symbol",
)
# Characters are classified by exact match first, then by Unicode category. The default class is "symbol".
_CLASS_BY_CHARACTER = {
    "\n\r": "line_break",
    "\t": "space",
    ".。": "stop",
    ",;:，、": "comma",
    "!?！？": "outcry",
    "'\"": "bracket",
}
_CLASS_BY_CATEGORY = {
    "Lu Lt": "upper",
    "Ll Lo Lm Mn Mc": "lower",
    "Nd": "digit",
    "Zs": "space",
    "Pd Ps Pe Pi Pf": "bracket",
}

FEATURES = (
    *(f"{name}_share" for name in _CLASSES),
    "doubled_character_share",
    "short_word_share",
    "top_word_share",
    "repeated_phrase_share",
    "repeated_line_share",
    "word_variety",
    "log_word_length",
    "log_line_length",
    "log_words",
)


def text_features(text: Column) -> Column:
    """Compute the `FEATURES` array over the full text, or return null if the text has no words."""
    class_lookup = _build_character_class_lookup()

    @F.arrow_udf("array<float>")
    def features(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_compute_features(value.as_py() or "", class_lookup) for value in texts],
            pa.list_(pa.float32()),
        )

    return features(text)


def _build_character_class_lookup() -> np.ndarray:
    """Map each BMP code point to its class index. The last entry, a symbol, also covers all higher code points."""
    by_category = {
        category: name
        for categories, name in _CLASS_BY_CATEGORY.items()
        for category in categories.split()
    }
    names = [
        by_category.get(unicodedata.category(chr(code_point)), "symbol")
        for code_point in range(1 << 16)
    ]
    for characters, name in _CLASS_BY_CHARACTER.items():
        for character in characters:
            names[ord(character)] = name
    return np.array([_CLASSES.index(name) for name in names], np.uint8)


def _compute_features(text: str, class_lookup: np.ndarray) -> np.ndarray | None:
    words = text.split()
    if not words:
        return None
    code_points = np.frombuffer(text.encode("utf-32-le"), "<u4")
    word_counts = Counter(words)
    counts = np.fromiter(word_counts.values(), np.int64)
    lengths = np.fromiter(map(len, word_counts), np.int64)
    num_trigrams = len(words) - 2
    lines = [line for line in text.splitlines() if line]
    ratios = [
        *np.bincount(
            class_lookup.take(code_points, mode="clip"), minlength=len(_CLASSES)
        )
        / len(code_points),
        np.count_nonzero(code_points[1:] == code_points[:-1]) / len(code_points),
        counts[lengths <= 3].sum() / len(words),
        (counts.max() - 1) / len(words),
        (
            1 - len(set(zip(words, words[1:], words[2:]))) / num_trigrams
            if num_trigrams > 0
            else 0
        ),
        1 - len(set(lines)) / len(lines),
    ]
    length_stats = [counts @ lengths / len(words), len(text) / len(lines), len(words)]
    # The square root stabilizes the variance of the ratios, and the log features are rescaled to match.
    lexical_diversity = math.log1p(len(word_counts)) / math.log1p(len(words))
    return np.array(
        [*np.sqrt(ratios), lexical_diversity, *np.log(length_stats) / (2, 10, 10)],
        np.float32,
    )
