import os
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from daybook.llm.kernels import word_coder
from daybook.llm.kernels.wavelet import WaveletMatrix
from daybook.llm.lengths import length_histogram, length_quantiles, truncation_losses
from daybook.llm.token_store import TokenStore
from daybook.llm.tokens import ID_TYPE, Encoder
from tests.llm.corpus import (
    EDGE_CASE_ID_ROWS,
    EDGE_CASE_TEXTS,
    documents,
    prose,
    sorted_tuples,
)

TEXT_FRAGMENTS = [
    *" \t\n\x0b\x0c\r\x1c\x85\xa0\u0301\u030c'sSJΣİ1.,!^😀\x00",
    "  ",
    " J",
    "The",
    "'ll",
]
TEXT_FRAGMENTS += ["<|endoftext|>", "<|ENDOFTEXT|>", "<|", "|>"]


@pytest.mark.parametrize("kind", ["word_bpe_49k", "byte_bpe_50k"])
def test_cached_word_encoding_matches_full_text_tokenization(kind, monkeypatch):
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], f"{kind}.json")
    )
    encoder = word_coder.CachingWordEncoder(tokenizer.to_str())
    assert encoder.by_word == kind.startswith("word")
    monkeypatch.setattr(word_coder, "_REMEMBERED_WORDS", 50)

    @settings(max_examples=1000, deadline=None, derandomize=True)
    @given(
        st.lists(
            st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join),
            min_size=1,
            max_size=4,
        )
    )
    def assert_matches_tokenizer(texts):
        ids, offsets = encoder.encode(pa.array(texts))
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == expected

    assert_matches_tokenizer()


@pytest.mark.parametrize("size", [0, 1, 63, 64, 65, 5000])
@pytest.mark.parametrize("n_symbols", [1, 2, 256, 257, 70_000])
def test_wavelet_matrix_queries_match_plain_array(size, n_symbols):
    ids = 3 * np.random.default_rng(size).integers(n_symbols, size=size).astype(
        np.uint32
    )
    original = WaveletMatrix.of(ids)
    matrix = WaveletMatrix.from_bytes(original.alphabet, original.to_bytes(), size)
    assert (
        matrix.decode().tolist()
        == matrix.access(np.arange(size)).tolist()
        == ids.tolist()
    )
    for token in [1, *ids[:5].tolist()]:
        assert (
            matrix.occurrences(token).tolist() == np.flatnonzero(ids == token).tolist()
        )
        assert matrix.rank(token, np.arange(size + 1)).tolist() == [
            0,
            *np.cumsum(ids == token),
        ]


def test_token_store_round_trips_and_supports_count_search_and_lookup(
    spark, tmp_path, encode
):
    rows = [
        *EDGE_CASE_ID_ROWS[:2],
        *enumerate([*EDGE_CASE_TEXTS, *map(prose, range(40))]),
        EDGE_CASE_ID_ROWS[-1],
    ]
    docs = documents(spark, rows[::-1])
    path = str(tmp_path / "tokens")
    TokenStore.write(docs, path, Encoder.load(spark, end_id=1), shard_tokens=2000)
    expected_docs, stream, locations = [], [], []
    for doc_id, text in rows:
        ids = [*encode(text), 1]
        expected_docs.append(
            (doc_id, len(stream), len(ids), np.array(ids, ID_TYPE).tobytes())
        )
        stream += ids
        locations += [(doc_id, offset) for offset in range(len(ids))]

    store = TokenStore(spark, path)
    target_token = stream[0]
    assert sorted_tuples(store.documents()) == expected_docs
    expected_occurrences = [
        (i, *locations[i]) for i, token in enumerate(stream) if token == target_token
    ]
    assert sorted_tuples(store.occurrences(target_token)) == expected_occurrences
    assert sorted_tuples(store.count([1, 10**6])) == [
        (1, len(rows), len(rows)),
        (10**6, 0, 0),
    ]
    positions = range(0, len(stream), 997)
    assert sorted_tuples(store.tokens_at([-1, *positions, len(stream)])) == [
        (i, stream[i]) for i in positions
    ]
    file_sizes = [file.stat().st_size for file in Path(path).glob("*.parquet")]
    assert len(file_sizes) > 4 and sum(file_sizes) < 2 * len(stream)


def test_length_histogram_gives_totals_quantiles_and_truncation_losses(spark, encode):
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, *(prose(i % 5, 10) for i in range(8))]),
        *EDGE_CASE_ID_ROWS,
    ]
    lengths = np.array([len(encode(text)) for _, text in rows])
    histogram = length_histogram(documents(spark, rows), Encoder.load(spark))
    assert sorted_tuples(histogram) == [
        (
            length,
            (lengths == length).sum(),
            (lengths >= length).sum(),
            lengths[lengths >= length].sum(),
            (lengths <= length).mean(),
            np.minimum(lengths, length).sum(),
        )
        for length in np.unique(lengths)
    ]
    probabilities = [0, 0.15, 0.5, 0.95, 1]
    limits = [0, 1, 100, 10**7]
    quantiles = np.quantile(lengths, probabilities, method="inverted_cdf")
    assert sorted_tuples(length_quantiles(histogram, probabilities)) == list(
        zip(probabilities, quantiles)
    )
    assert sorted_tuples(truncation_losses(histogram, limits)) == [
        (
            limit,
            (lengths > limit).sum(),
            np.minimum(lengths, limit).sum(),
            np.maximum(lengths - limit, 0).sum(),
        )
        for limit in limits
    ]
