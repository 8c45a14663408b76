"""Text statistics used by the quality rules and as features for the quality ranker."""

import string

import numpy as np

from daybook.llm.kernels import ragged
from daybook.llm.kernels.texts import TextBuffer

_SYMBOLS = b"#*$%&|<>"
_WHITE_SPACE = b" \t\n\x0b\x0c\r"
# Excluding whitespace and UTF-8 continuation bytes leaves exactly one byte per code point in a word.
_LEADING_BYTES = bytes(
    n for n in range(256) if n not in _WHITE_SPACE and n >> 6 != 0b10
)
_CHARACTER_CLASSES = (
    string.ascii_uppercase,
    string.digits,
    string.punctuation,
    "!?",
    ".,;:",
)
_REPEAT_WIDTH = 3
_TOKEN_BUCKETS = 32


def base_counts(texts: TextBuffer) -> dict[str, np.ndarray]:
    words, lines = texts.words, texts.lines()
    dup_ngram_starts = words.window_starts(_REPEAT_WIDTH)[
        words.windows(_REPEAT_WIDTH).repeated()
    ]
    in_dup_ngram = np.zeros(len(words.values), bool)
    for offset in range(_REPEAT_WIDTH):
        in_dup_ngram[dup_ngram_starts + offset] = True
    return {
        "n_words": words.counts,
        "word_chars": texts.count_bytes(_LEADING_BYTES),
        "n_symbols": texts.count_bytes(_SYMBOLS),
        "n_dup_lines": lines.counts - lines.distinct().counts,
        "n_repeat_words": ragged.segment_sums(in_dup_ngram, words.bounds),
    }


def extract_features(texts: TextBuffer) -> np.ndarray:
    """Return one row per text of length, ratio and hashed token features, each roughly in [0, 1]."""
    counts = base_counts(texts)
    n_words = np.maximum(counts["n_words"], 1)
    n_chars = np.maximum(counts["word_chars"], 1)
    n_lines = texts.count_bytes(b"\n") + 1
    tokens = texts.tokens()
    buckets = (tokens.values % _TOKEN_BUCKETS).astype(np.int64)
    flat_indices = ragged.parent_indices(tokens.bounds) * _TOKEN_BUCKETS + buckets
    bucket_counts = np.bincount(flat_indices, minlength=len(n_words) * _TOKEN_BUCKETS)
    token_freqs = bucket_counts.reshape(-1, _TOKEN_BUCKETS) / (
        tokens.counts[:, None] + _TOKEN_BUCKETS
    )
    lengths = [counts["n_words"], n_chars / n_words, n_words / n_lines]
    char_class_counts = [
        texts.count_bytes(chars.encode()) for chars in _CHARACTER_CLASSES
    ]
    return np.column_stack(
        [
            *(np.log1p(length) / 10 for length in lengths),
            *(
                np.sqrt(count / n_chars)
                for count in (counts["n_symbols"], *char_class_counts)
            ),
            1 / np.sqrt(n_words),
            counts["n_repeat_words"] / n_words,
            counts["n_dup_lines"] / n_lines,
            texts.words.distinct().counts / n_words,
            token_freqs.max(axis=1),
            token_freqs,
        ]
    )
