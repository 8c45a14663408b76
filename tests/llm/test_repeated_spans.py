import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from daybook.llm import frames
from daybook.llm.kernels.suffix_sort import sort_suffixes
from daybook.llm.repeated_spans import remove_repeated_spans
from tests.llm import brute_force
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ID_ROWS,
    EDGE_CASE_TEXTS,
    documents,
    prose,
    sorted_tuples,
)


def collect_cleaned_docs(docs, *args) -> list[tuple]:
    rows = sorted_tuples(remove_repeated_spans(docs, *args))
    return [(list(map(tuple, spans)), bytes(cleaned)) for _, _, spans, cleaned in rows]


@settings(max_examples=150, deadline=None, derandomize=True)
@given(
    st.lists(
        st.sampled_from([b"\0", b"\xff", b"ab" * 9, b"a" * 25, b"\x80abc"]), max_size=40
    ),
    st.integers(8, 70),
    st.integers(1, 500),
)
def test_suffixes_are_sorted_by_prefix_within_buckets(parts, depth, bucket_size):
    data = b"".join(parts)
    starts = np.arange(max(len(data) - depth + 1, 0))
    bounds = np.append(starts[::bucket_size], len(starts))
    order, is_group_start = sort_suffixes(
        np.frombuffer(data, np.uint8), starts, bounds, depth
    )
    sort_keys = [
        (start // bucket_size, data[start : start + depth]) for start in starts
    ]
    assert order.tolist() == sorted(starts, key=sort_keys.__getitem__)
    assert is_group_start.tolist() == [
        i == 0 or sort_keys[start] != sort_keys[order[i - 1]]
        for i, start in enumerate(order)
    ]


def test_removes_repeated_spans_within_and_across_edge_case_texts(spark):
    passage = prose(5, 60).encode("ascii", "ignore").decode()
    texts = [
        *EDGE_CASE_TEXTS,
        f"<{passage}>",
        f"[{passage[:99]}]",
        f"({passage[:100]})",
        passage[:60],
        passage[60:120],
        f"{passage[110:210]}{passage[:100]}",
        "é" * 80,
        LONG_TEXT[50_000:200_000],
    ]
    results = collect_cleaned_docs(documents(spark, texts))
    assert results == brute_force.without_repeats(texts, 100)
    assert [spans for spans, _ in results[8:13]] == [[], [(1, 101)], [], [], [(0, 200)]]


@pytest.mark.parametrize(("min_bytes", "bucket_stretches"), [(12, 1), (40, 3)])
def test_oversized_buckets_are_split_without_missing_repeated_spans(
    spark, min_bytes, bucket_stretches
):
    rng = random.Random(0)
    parts = ["a", "b", " ", "a common line of the corpus\n"]
    texts = ["".join(rng.choices(parts, [8, 8, 8, 1], k=80)) for _ in range(90)]
    rows = [(i * 10**17 - 4 * 10**18, text) for i, text in enumerate(texts)]
    results = collect_cleaned_docs(
        documents(spark, rows[::-1]), min_bytes, bucket_stretches
    )
    assert results == brute_force.without_repeats(texts, min_bytes)


def test_result_is_unchanged_with_broadcast_disabled(
    spark, monkeypatch, only_hinted_broadcasts
):
    monkeypatch.setattr(frames, "MAX_BROADCAST_ROWS", 0)
    texts = [
        prose(1),
        prose(2),
        prose(1),
        prose(3) + prose(2)[:300],
        prose(4) + prose(2)[:80],
    ]
    texts += ["y" * 99, "z" * 100, "z" * 100, "w" * 101, None]
    assert collect_cleaned_docs(documents(spark, texts)) == brute_force.without_repeats(
        texts, 100
    )


def test_duplicate_rows_count_as_repeats_and_null_ids_sort_last(spark):
    result_df = remove_repeated_spans(documents(spark, EDGE_CASE_ID_ROWS)).selectExpr(
        "doc_id", "length(kept) = n_bytes"
    )
    assert sorted_tuples(result_df) == [
        (-5, False),
        (-5, True),
        (7, True),
        (7, True),
        (None, False),
    ]
