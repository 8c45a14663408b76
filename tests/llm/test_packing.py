from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from daybook.llm.kernels.bin_slack import pack_windows
from daybook.llm.packing import pack_documents, pad_sequences, explode_sequence_pieces
from daybook.llm.tokens import ID_TYPE, Encoder
from tests.llm.corpus import EDGE_CASE_ID_ROWS, EDGE_CASE_TEXTS, documents, prose


@settings(max_examples=300, deadline=None, derandomize=True)
@given(st.lists(st.integers(1, 20), max_size=11))
def test_each_window_has_optimal_fill_given_longest_remaining_item(lengths):
    windows = list(pack_windows(lengths, 20))
    remaining = Counter(lengths)
    assert sorted(item for window in windows for item in window) == list(
        range(len(lengths))
    )
    for window in windows:
        *others, longest = sorted(remaining.elements())
        subset_sums = {
            longest + sum(subset)
            for n in range(len(others) + 1)
            for subset in combinations(others, n)
        }
        assert sum(lengths[item] for item in window) == max(
            total for total in subset_sums if total <= 20
        )
        remaining -= Counter(lengths[item] for item in window)


@pytest.mark.parametrize(
    "texts",
    [[*EDGE_CASE_TEXTS, *(prose(n, n % 150) for n in range(400))], ["a " * 140] * 300],
    ids=["all lengths", "copies of which no two fit together"],
)
def test_packs_every_token_exactly_once_without_gaps(spark, encode, texts):
    rows = [*enumerate(texts, 10), *EDGE_CASE_ID_ROWS]
    encoder = Encoder.load(spark, end_id=2)
    sequences_df = pack_documents(
        documents(spark, rows, 8), encoder, capacity=256, pool_tokens=50_000
    )
    expected = Counter(
        (doc_id, len(token_ids), *indexed_token)
        for doc_id, token_ids in ((doc_id, [*encode(text), 2]) for doc_id, text in rows)
        for indexed_token in enumerate(token_ids)
    )
    assert expected == Counter(
        (piece.doc_id, piece.doc_tokens, *indexed_token)
        for piece in explode_sequence_pieces(sequences_df).collect()
        for indexed_token in enumerate(
            np.frombuffer(piece.ids, ID_TYPE).tolist(), piece.start
        )
    )

    packed_rows = sequences_df.collect()
    for row in packed_rows:
        end_offsets = np.cumsum([piece.length for piece in row.pieces]).tolist()
        assert [piece.offset for piece in row.pieces] == [0, *end_offsets[:-1]]
        assert end_offsets[-1] == row.n_tokens <= 256
    assert len({row.sequence_id for row in packed_rows}) == len(packed_rows)
    assert len(packed_rows) <= 1.01 * sum(row.n_tokens for row in packed_rows) / 256


def test_pads_sequences_unless_length_is_power_of_two(spark):
    docs_df = documents(spark, ["a " * 7, "a " * 8])
    sequences_df = pack_documents(
        docs_df, Encoder.load(spark, end_id=2), capacity=12, min_fill=0
    )
    padded_rows = (
        pad_sequences(sequences_df, 12, pad_id=9).orderBy("n_tokens").collect()
    )
    assert [row.n_padding for row in padded_rows] == [0, 3]
    assert np.frombuffer(padded_rows[1].ids, ID_TYPE)[-4:].tolist() == [2, 9, 9, 9]
    assert [len(row.ids) // 4 for row in padded_rows] == [8, 12]
