"""Word-level tokenizer cache that produces the same token ids many times faster."""

import re
import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from daybook.llm.kernels import ragged

_REMEMBERED_WORDS = 1 << 20
_MAX_CACHED_WORD_BYTES = 32
_TEXTS_PER_CALL = 128
_ID_LISTS = pa.large_list(pa.uint32())
_SEPARATOR = "^"
_PUNCTUATION = "!#$%&*,.:;?"
_IS_PUNCTUATION = np.isin(np.arange(256), list(_PUNCTUATION.encode()))
_PROBE_TEXT = (
    " It's  a test,\tof 12 words -\n\nand of 's\r\nÉΣ ́ white\x0bspace\x0c. "
    + " ".join(
        letter + mark for letter in string.ascii_letters for mark in _PUNCTUATION
    )
)


class CachingWordEncoder:
    """Encodes each distinct word once, provided the tokenizer ignores whitespace and case.

    This is detected by probing its normalizer and pre-tokenizer; other tokenizers get whole texts.
    The ids of the first million words are cached, which covers the common words of any language.
    """

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._separator = self._encode_each([_SEPARATOR]).values.to_numpy()
        self.by_word = len(self._separator) == 1 and self._sees_only_plain_words()
        self._words = pa.array([], pa.string())
        self._word_ids = pa.array([], _ID_LISTS)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and the offsets that delimit each text."""
        if not self.by_word:
            id_lists = pa.concat_arrays(
                list(map(self._encode_each, _iter_text_batches(texts)))
            )
            return id_lists.values.to_numpy(), id_lists.offsets.to_numpy()
        word_lists = _pre_tokenize(texts)
        words = word_lists.values.dictionary_encode()
        id_lists = self._recall(words.dictionary).take(words.indices)
        return (
            id_lists.values.to_numpy(),
            id_lists.offsets.to_numpy()[word_lists.offsets.to_numpy()],
        )

    def _sees_only_plain_words(self) -> bool:
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        added_tokens = (
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        )
        if None in (normalizer, pre_tokenizer) or any(
            re.search(rf"^\w|[\s{_PUNCTUATION}]", t) for t in added_tokens
        ):
            return False

        def get_pre_tokens(*texts: str) -> list[str]:
            splits = (
                pre_tokenizer.pre_tokenize_str(normalizer.normalize_str(text))
                for text in texts
            )
            return [pre_token for split in splits for pre_token, _ in split]

        return get_pre_tokens(_PROBE_TEXT) == get_pre_tokens(
            *_pre_tokenize(pa.array([_PROBE_TEXT])).values.to_pylist()
        )

    def _recall(self, words: pa.Array) -> pa.Array:
        """Look up the token ids of distinct ``words``, encoding any cache misses."""
        match_indices = pc.index_in(self._words, words)
        hit_indices = match_indices.drop_null().to_numpy()
        is_new = np.ones(len(words), bool)
        is_new[hit_indices] = False
        new_words = words.filter(is_new)
        new_ids = pa.concat_arrays(
            list(map(self._encode_together, _iter_text_batches(new_words)))
        )
        id_lists = pa.concat_arrays(
            [self._word_ids.filter(match_indices.is_valid()), new_ids]
        )
        if len(self._words) < _REMEMBERED_WORDS:
            is_cacheable = pc.less_equal(
                pc.binary_length(new_words), _MAX_CACHED_WORD_BYTES
            )
            self._words = pa.concat_arrays(
                [self._words, new_words.filter(is_cacheable)]
            )
            self._word_ids = pa.concat_arrays(
                [self._word_ids, new_ids.filter(is_cacheable)]
            )
        return id_lists.take(
            np.argsort(np.concatenate([hit_indices, np.flatnonzero(is_new)]))
        )

    def _encode_together(self, words: list[str]) -> pa.Array:
        """Encode the words as one delimited text and split the result on the separator id.

        Falls back to encoding each word separately if any of them produces that id.
        """
        ids = self._encode_each(
            [f" {_SEPARATOR} ".join([*words, ""])]
        ).values.to_numpy()
        separator_positions = np.flatnonzero(ids == self._separator)
        if len(separator_positions) != len(words):
            return self._encode_each(words)
        bounds = np.append(0, separator_positions - np.arange(len(separator_positions)))
        return pa.LargeListArray.from_arrays(
            bounds, np.delete(ids, separator_positions)
        )

    def _encode_each(self, texts: list[str]) -> pa.Array:
        encodings = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return pa.array([encoding.ids for encoding in encodings], _ID_LISTS)


def _iter_text_batches(texts: pa.Array) -> Iterator[list[str]]:
    for start in range(0, len(texts) + 1, _TEXTS_PER_CALL):
        yield texts[start : start + _TEXTS_PER_CALL].to_pylist()


def _pre_tokenize(texts: pa.Array) -> pa.Array:
    """Split texts into words, detaching punctuation from ASCII letters and lowercasing initials.

    A capital followed by a non-ASCII character is left unchanged, since a combining accent may
    compose with only one case.
    """
    data, bounds = ragged.from_binary(texts)
    after_letter = (
        np.flatnonzero(((data[:-1] | 32) - 97 < 26) & (data[1:] - 33 < 31)) + 1
    )
    punct_positions = after_letter[_IS_PUNCTUATION[data[after_letter]]]
    data = np.insert(data, punct_positions, 32)
    bounds = bounds + np.searchsorted(punct_positions, bounds)
    data[1:-1][(data[:-2] <= 32) & (data[1:-1] - 65 < 26) & (data[2:] < 128)] |= 32
    return pc.ascii_split_whitespace(ragged.to_binary(data, bounds).view(pa.string()))
